from datetime import date

from airtally.functions.labels import PACK_FAMILIES
from airtally.models.next_pack import build_buyer_profiles
from airtally.periods import Period
from airtally.sources import catalog
from tests.support import frame, collect_sorted_rows


def test_buyer_profiles_have_no_sort_or_shuffle_after_weekly_explode(spark, capsys):
    purchases = frame(
        spark,
        catalog.PACK_PURCHASES.schema,
        """
        9 1 A 2024-04-01 DATA 5 - 2024-04-02
        2 1 A 2024-04-03 DATA 5 - 2024-04-04
        3 1 A 2024-04-03 VOICE 5 - 2024-04-04
        5 1 A 2024-04-08 VOICEDATA 5 - 2024-04-09
        4 1 A 2024-04-09 DATA 5 - 2024-04-10
        """,
    )
    profiles = build_buyer_profiles(
        purchases, Period(date(2024, 3, 31), date(2024, 4, 14))
    )
    data, voice, voice_data = map(PACK_FAMILIES.index, ("DATA", "VOICE", "VOICEDATA"))
    assert collect_sorted_rows(
        profiles, "domingo", "bought", f"bought_{data}", "last_family", "next_family"
    ) == [
        (date(2024, 4, 7), 3, 2, voice, voice_data),
        (date(2024, 4, 14), 5, 3, data, None),
    ]
    profiles.explain()
    downstream_plan, explode_node, _ = capsys.readouterr().out.partition(
        "Generate explode"
    )
    assert (
        explode_node
        and "Sort" not in downstream_plan
        and "Exchange" not in downstream_plan
    )
