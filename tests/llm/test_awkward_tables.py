"""Test every operator with null ids, duplicate rows, duplicate ids, invalid UTF-8 and column name collisions."""

import pytest
from pyspark.sql.functions import col, length, lit, unhex

from reelkin.llm.byte_bpe import encode
from reelkin.llm.classifier import classify, train_classifier
from reelkin.llm.contamination import find_contamination
from reelkin.llm.languages import identify_languages, learn_profiles
from reelkin.llm.lattice import Vocabulary
from reelkin.llm.licenses import scan_licenses
from reelkin.llm.likelihood import score_documents
from reelkin.llm.near_copies import group_near_duplicates
from reelkin.llm.passages import deduplicate_passages
from reelkin.llm.rules import score_by_rules
from reelkin.llm.sharding import assign_shards
from reelkin.sources.scratch import materialize
from tests.llm.support import documents, generate_text
from tests.support import rows

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 60)
IDS = [(None,), (1,), (1,), (2,), (2,), (3,), (4,), (5,)]
CONFLICTING_COLUMNS = """anchor bucket changed component content count dice first held_out ids items key label license line load
    n_words node own position quality range record row score serial shard size slot spans start term tie word""".split()


@pytest.fixture
def awkward(spark):
    docs_df = documents(
        spark,
        [
            (None, FIRST),
            (1, FIRST),
            (1, FIRST),
            (2, SECOND),
            (2, "Hi"),
            (3, SECOND),
            (4, None),
        ],
    )
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(5, 6).select(
        "id", unhex(lit("61FF2062C3")).cast("string")
    )
    return materialize(
        docs_df.union(invalid_utf8_df).withColumns(
            dict.fromkeys([*CONFLICTING_COLUMNS, "lang"], lit("xx"))
        )
    )


def test_sharding(awkward):
    sharded_df = assign_shards(
        awkward, 2, size=length("text"), key=col("text"), tie=col("doc_id")
    )
    assert sharded_df.columns == [
        *awkward.drop("shard", "slot").columns,
        "shard",
        "slot",
    ]
    result = sharded_df.toArrow()
    assert rows(result.select(["doc_id"])) == IDS and len(
        set(rows(result.select(["shard", "slot"])))
    ) == len(IDS)
    assert set(rows(result.select(["size", "key", "range", "record"]))) == {("xx",) * 4}


def test_encoding(awkward, tokenizer):
    assert rows(encode(awkward, tokenizer).select("doc_id", "lossless")) == [
        (doc_id, doc_id != 5) for (doc_id,) in IDS
    ]


def test_likelihood_scoring(awkward):
    scored_df = score_documents(
        awkward, Vocabulary.from_weights({}), held_out=col("doc_id") > 1
    )
    result = rows(scored_df.select("doc_id", "n_tokens", "n_known", "train_tokens"))
    assert result[:5] == [
        (None, 61, 61, 183),
        (1, 61, 61, 183),
        (1, 61, 61, 183),
        (2, 2, 1, 183),
        (2, 61, 1, 183),
    ]
    assert result[5:] == [(3, 61, 1, 183), (4, 1, 1, 183), (5, 3, 1, 183)]


def test_language_identification(awkward):
    result = identify_languages(awkward, learn_profiles(awkward))
    assert rows(result.select("doc_id", "lang_pred")) == [
        (doc_id, "und" if doc_id == 4 else "xx") for (doc_id,) in IDS
    ]


def test_near_duplicate_grouping(awkward):
    result = group_near_duplicates(awkward).select("doc_id", "component_id", "kept")
    assert rows(result) == [
        (doc_id, 2 if doc_id == 3 else doc_id, doc_id != 3) for (doc_id,) in IDS
    ]


def test_passage_deduplication(awkward):
    result = deduplicate_passages(awkward, carry=CONFLICTING_COLUMNS).select(
        "doc_id", "removed_words", "changed", "key", "own", "spans"
    )
    assert rows(result) == [
        (doc_id, 60 * (doc_id == 3), doc_id == 3, "xx", "xx", "xx") for (doc_id,) in IDS
    ]


def test_classifier(spark, awkward):
    labels = spark.createDataFrame(
        [(1, 1), (1, 1), (3, 0), (None, 0), (4, None), (5, 7)], "doc_id long, label int"
    )
    result = classify(awkward, train_classifier(awkward, labels)).toArrow()
    assert rows(result.select(["doc_id"])) == IDS
    scores = dict(rows(result))
    assert scores[None] == scores[1] > 0.5 > scores[3]


def test_license_scan(awkward):
    assert rows(scan_licenses(awkward)) == [
        (doc_id, None, 0.0, None, []) for (doc_id,) in IDS
    ]


def test_contamination(spark, awkward):
    benchmark = documents(
        spark, [(7, FIRST), (7, FIRST), (None, "hi")]
    ).withColumnRenamed("doc_id", "item_id")
    result = find_contamination(awkward, benchmark.withColumn("terms", lit(1))).select(
        "doc_id", "n_hit", "items"
    )
    assert rows(result)[:5] == [
        (None, 60, ["7"]),
        (1, 60, ["7"]),
        (1, 60, ["7"]),
        (2, 0, []),
        (2, 1, []),
    ]


def test_rule_based_scoring(awkward):
    result = score_by_rules(awkward).toArrow()
    assert rows(result.select(["doc_id"])) == IDS
    assert all(0 < quality < 1 for quality in result["quality"].to_pylist())
