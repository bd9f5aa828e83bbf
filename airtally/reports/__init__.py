"""Operations and marketing reports, implemented as DataFrame transformations."""
