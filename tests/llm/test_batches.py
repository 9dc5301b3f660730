"""Test that Arrow batch sizes are bounded and results do not depend on batch boundaries."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from movemerit.llm.batches import map_arrow_batches
from movemerit.llm.near_duplicates import group_near_duplicates
from tests.builders import collect_by_key
from tests.llm.brute_force import find_connected_components
from tests.llm.samples import random_words

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MEGABYTE = 1 << 20


def measure_text_bytes_per_batch(session, n_rows, text_length):
    def measure(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    texts_df = session.range(n_rows, numPartitions=1).select(
        F.repeat(F.lit("x"), text_length)
    )
    return [
        row.size
        for row in map_arrow_batches(
            texts_df.toDF("text"), measure, "size long"
        ).collect()
    ]


def test_limits_batch_size_for_long_texts(spark):
    sizes = measure_text_bytes_per_batch(spark.newSession(), 3000, 10_000)
    assert sum(sizes) == 3000 * 10_000
    assert max(sizes) <= 4 * MEGABYTE + 10_000


def test_oversized_text_gets_its_own_batch(spark):
    assert (
        measure_text_bytes_per_batch(spark.newSession(), 3, 5 * MEGABYTE)
        == [5 * MEGABYTE] * 3
    )


def test_respects_session_batch_size_limit(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "16m")
    assert measure_text_bytes_per_batch(session, 1000, 10_000) == [1000 * 10_000]


def test_near_duplicates_are_linked_across_batches(spark, documents):
    session = spark.newSession()
    words = random_words(1, 300)
    session.conf.set(MAX_BATCH_BYTES_KEY, "1k")
    texts = {
        doc_id: " ".join(words[7 * doc_id :][:104])
        for doc_id in range(20)
        if doc_id != 10
    }
    result = group_near_duplicates(documents(texts, session))
    assert collect_by_key(
        result, "doc_id", "component_id"
    ) == find_connected_components(texts, 80)
    assert set(find_connected_components(texts, 80).values()) == {0, 11}
