import numpy as np
import pyarrow as pa
import pytest

from airtally.llm.arrays import splitmix64
from airtally.llm.exchange import PACKED_SCHEMA, Exchange, Records


@pytest.mark.parametrize("fan_out", [3, 8192])
def test_shuffle_preserves_records_and_colocates_equal_keys(spark, fan_out):
    exchange = Exchange(("constant", "key", "wide"), buckets=20, fan_out=fan_out)

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield from exchange.pack(
                Records.of(constant=-7, key=ids % 100, wide=splitmix64(ids)),
                splitmix64(ids % 100),
            )

    def add_key_counts(chunks):
        records = Records.concat(chunks)
        yield pa.record_batch(
            {**records, "met": np.bincount(records["key"])[records["key"]]}
        )

    packed_df = spark.range(0, 5000, numPartitions=4).mapInArrow(
        pack_batches, PACKED_SCHEMA
    )
    shuffled_rows = exchange.reduce(
        packed_df, add_key_counts, "constant long, key long, wide long, met long"
    ).collect()

    hashes = splitmix64(np.arange(5000)).view(np.int64).tolist()
    assert sorted(map(tuple, shuffled_rows)) == sorted(
        (-7, row_id % 100, hashes[row_id], 50) for row_id in range(5000)
    )
