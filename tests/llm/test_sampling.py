import zlib

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length

from tallymill.llm.sampling import is_held_out, sample_per_label
from tests.llm.corpus import MANY_PARTITIONS_CONF, generate_text, table
from tests.support.checks import configured, collect_sorted


def test_holds_out_one_fifth_of_ids_by_crc32(spark):
    ids_df = table(spark, doc_id=[*range(-5, 50), None])
    held_out_by_id = dict(ids_df.select("doc_id", is_held_out(col("doc_id"))).collect())
    assert held_out_by_id.pop(None) is True
    assert held_out_by_id == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in held_out_by_id
    }


def test_samples_uniformly_up_to_byte_limit_and_keeps_all_rare_label_texts(spark):
    texts_df = spark.range(100_000, 200_000).selectExpr("id", "string(id) AS text")
    labels_df = texts_df.selectExpr("id", "id < 100399 AS label")
    sample = collect_sorted(
        sample_per_label(texts_df, 400 * 6, 0, labels_df), "label", "int(text)"
    )
    majority_ids = [doc_id for is_rare, doc_id in sample if not is_rare]
    assert (len(majority_ids), len(sample)) == (400, 400 + 399)
    assert 160 < sum(doc_id < 150_000 for doc_id in majority_ids) < 240


def test_duplicate_texts_do_not_affect_sample(spark):
    texts = [generate_text(15, seed) for seed in range(320)]
    labelled_df = table(spark, label=["few"] * 20 + ["many"] * 300, text=texts)
    duplicates_df = spark.range(80_000).select(
        expr("if(id % 2 = 0, 'few', 'many')"), lit([texts[0], texts[20]])[col("id") % 2]
    )
    sample = collect_sorted(sample_per_label(labelled_df, 8000, seed=0))
    assert sum(label == "few" for label, *_ in sample) == 20
    assert (
        collect_sorted(sample_per_label(labelled_df.union(duplicates_df), 8000, seed=0))
        == sample
    )


def test_per_label_sample_is_bounded_and_deterministic_under_skew(spark):
    texts = [generate_text(15, seed) for seed in range(900)] + [
        generate_text(15, 0)
    ] * 300
    texts += ["rare", generate_text(9000, 1), None, "unlabelled"]
    labels = ["common"] * 1200 + ["rare", "one long text", "no text", None]
    labelled_df = table(spark, label=labels, text=texts)

    sample_df = sample_per_label(labelled_df, 8000, seed=0)
    bytes_by_label = dict(
        sample_df.groupBy("label").agg(F.sum(octet_length("text"))).collect()
    )
    assert bytes_by_label.pop("rare") == 4
    assert bytes_by_label.keys() == {"common", "one long text"}
    assert all(7000 < size <= 8000 for size in bytes_by_label.values())
    with configured(spark, MANY_PARTITIONS_CONF):
        assert collect_sorted(
            sample_per_label(labelled_df.repartition(7), 8000, seed=0)
        ) == collect_sorted(sample_df)
