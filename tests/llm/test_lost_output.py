"""Tests that results are unchanged when shuffle output is lost and only the lost part is recomputed."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

from termlens.llm.embedding_dedup import embedding_components
from termlens.llm.jaccard_join import jaccard_components
from termlens.llm.packing import pack_documents
from termlens.llm.queries import packing_encoder
from termlens.llm.sharding import assign_shards
from termlens.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text

# These texts are synthetic test data.
RNG = random.Random(12)
TEXTS = [generate_text(RNG, RNG.randint(40, 200)) for _ in range(120)]
ROWS = [
    *enumerate([*TEXTS, *TEXTS[:10], *(f"{text} more" for text in TEXTS[5:25])]),
    *make_edge_case_rows(),
]

VECTOR_EXPRS = (
    "doc_id AS vec_id",
    "array(1F, float(doc_id % 40 - 20)) AS embedding",
    "0 AS label",
)

OPERATORS = {
    "packing": lambda docs: pack_documents(docs, packing_encoder(), capacity=256),
    "substring_dedup": lambda docs: remove_repeated_passages(docs, block_bytes=2**16),
    "jaccard_join": lambda docs: jaccard_components(docs, block_bytes=2**16),
    "sharding": lambda docs: assign_shards(docs, n_shards=7),
    "embedding_dedup": lambda docs: embedding_components(
        docs.selectExpr(*VECTOR_EXPRS)
    ),
}


class ShuffleLossInjector:
    """Simulates executor loss by unregistering half of all new shuffle map outputs."""

    def __init__(self, spark: SparkSession) -> None:
        self.context = spark.sparkContext._jsc.sc()
        self.tracker = self.context.env().mapOutputTracker()
        self.holder = self.context.env().blockManager().shuffleServerId()
        self.outputs_left: dict[int, int] = {}

    def inflict_on(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` and unregister every second map output, so its next action must recompute them."""
        start_shuffle_id = self.context.newShuffleId()
        df.collect()
        for shuffle_id in range(start_shuffle_id, self.context.newShuffleId()):
            for map_index in range(
                0, self.tracker.getNumAvailableOutputs(shuffle_id), 2
            ):
                self.tracker.unregisterMapOutput(shuffle_id, map_index, self.holder)
            self.outputs_left[shuffle_id] = self.tracker.getNumAvailableOutputs(
                shuffle_id
            )
        return df

    def any_replaced(self) -> bool:
        count_available = self.tracker.getNumAvailableOutputs
        return any(
            count_available(shuffle_id) > n_remaining
            for shuffle_id, n_remaining in self.outputs_left.items()
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_by_shuffle_loss_before_checkpoints_and_collect(
    spark, monkeypatch, name
):
    docs = create_corpus_df(spark, ROWS)
    expected = OPERATORS[name](docs).collect()

    injector = ShuffleLossInjector(spark)
    original_checkpoint = type(docs).checkpoint
    monkeypatch.setattr(
        type(docs),
        "checkpoint",
        lambda df: original_checkpoint(injector.inflict_on(df)),
    )
    recovered = injector.inflict_on(OPERATORS[name](docs)).collect()

    assert injector.any_replaced()
    assert sorted(recovered, key=repr) == sorted(expected, key=repr)
