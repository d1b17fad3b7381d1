from pyspark.sql import functions as F

from marketlens.llm.quality import STATISTICS, fit_rules, score_quality, statistics, text_statistics


def test_tells_junk_from_prose_on_held_out_rows(spark, documents, prose):
    rows, labels = [], []
    for n in range(400):
        good, text = n % 4 != 0, prose(n, 5 + n % 9)
        rows.append((n, text if good else " ".join(w + "$$$" for w in text.split()) if n % 8 else " | ".join(text.split())))
        labels.append((n, int(good)))
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(documents(rows), known.where("doc_id < 250")).collect()}
    assert len(scores) == 400 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[n] >= 0.5) == bool(good) for n, good in labels[250:]) >= 145


def test_odd_rows_and_labels(spark, odd, nothing):
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 7), (None, 0)], "doc_id long, quality int")
    scores = [r["score"] for r in score_quality(odd, labels).collect()]
    assert len(scores) == odd.count() and all(s > 0.5 for s in scores)
    assert {r["score"] for r in score_quality(odd, labels.where("false")).collect()} == {0.5}
    assert score_quality(nothing, labels).count() == 0
    assert statistics("") == (0.0,) * len(STATISTICS)


def test_equal_texts_with_both_labels_get_their_share(documents):
    rows = text_statistics(documents([(n, "same") for n in range(40)])).withColumn("label", (F.col("doc_id") % 4 > 0).cast("int"))
    assert abs(rows.select(fit_rules(rows).score()).first()[0] - 0.75) < 1e-6
