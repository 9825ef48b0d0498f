"""Grouping of exact and near-duplicate documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from reelkin.llm.frames import document_id, lookup_join, text_or_empty
from reelkin.llm.linking import cluster_near_duplicates
from reelkin.llm.minhash import SimilarityConfig, sketch
from reelkin.sources.scratch import materialize


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents and return ``(doc_id, n_shingles, component_id, kept)`` for each row.

    Each document is represented by the distinct word shingles of its full text, with A to Z lower-cased. Circulant
    MinHash bands generate candidate pairs, which are verified by the Jaccard similarity of the full sets.
    ``component_id`` is the smallest id in the connected component, and that document is marked as ``kept``.

    Texts that are null or contain no words are never matched. Neither are rows with a null id, which are kept with
    a null component. Rows with the same id are treated as one document and get the same component. Empty input
    returns no rows.
    """
    texts = documents.select(document_id().alias("node"), text_or_empty())
    sketches = materialize(sketch(texts, config))
    groups = cluster_near_duplicates(
        sketches, lambda nodes: lookup_join(texts, nodes, "node", "left_semi"), config
    )
    return lookup_join(sketches.select("node", "size"), groups, "node", "left").select(
        col("node").alias("doc_id"),
        col("size").alias("n_shingles"),
        coalesce("component", "node").alias("component_id"),
        col("component").isNull().alias("kept"),
    )
