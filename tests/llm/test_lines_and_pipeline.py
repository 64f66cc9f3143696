"""Line templates, the line model on held-out labels, and the pipeline.  Notices are made up for the tests."""

import corpus_pipeline
from marketpulse.llm import queries
from marketpulse.llm.line_templates import without_recurring_lines


def test_recurring_templates_go_but_for_the_first(spark):
    names = ["Ann", "Bob", "Cem", "Dag", "Eve", "Fay"]
    rows = [(i, f"own text number of {n} alone here\nPosted by {n} on 2026-01-0{i + 1} in the main forum\nBye.") for i, n in enumerate(names)]
    rows += [(50, None), (51, ""), (None, rows[1][1]), (1, rows[1][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = without_recurring_lines(docs, min_documents=5, min_words=8)
    assert "Python" not in found._jdf.queryExecution().toString()
    cut = [(i, t.split("\n")[0]) if i and t else (i, t) for i, t in rows]
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=repr) == sorted(cut, key=repr)
    assert without_recurring_lines(docs.limit(0)).count() == 0


def test_long_lines_go_from_the_second_document_on(spark):
    long = "The parcel office at the old harbour opens for visitors every morning except on public holidays"
    short, numbers = "Opens again next week", " ".join(map(str, range(10, 40)))
    rows = [(1, f"{long}\n{short}\n{numbers}\nfirst"), (2, f"second\n{long}\n{short}\n{numbers.replace('1', '2')}"), (3, f"{long}\n{long}")]
    found = {r.doc_id: r.text for r in without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: rows[1][1].replace(f"{long}\n", ""), 3: ""}


def test_short_lines_go_where_they_recur_often(spark):
    rows = [(i, f"{'abcdef'[i] * 3} stands alone\nRead more\n\n \t\nPage {i}", "x", "y") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, version string")
    found = {r.doc_id: r for r in without_recurring_lines(docs).collect()}
    assert found[0].text == rows[0][1] and found[0].id == "x" and found[0].version == "y"
    assert all(found[i].text == rows[i][1].split("\n")[0] + "\n\n \t" and found[i].n_dropped_lines == 2 for i in range(1, 6))


def test_very_long_texts_lose_many_lines(spark):
    lines = [f"{'a' * (i % 90 + 1)} {'b' * (i // 90)} recurs" for i in range(40_000)]
    rows = [(i, "\n".join([*lines, f"end {'xyzuvw'[i]}"])) for i in range(6)]
    found = without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(6)).collect()
    assert {r.doc_id: r.text for r in found} == {0: rows[0][1]} | {i: f"end {'xyzuvw'[i]}" for i in range(1, 6)}


def test_documents_without_an_id_pass_the_near_duplicate_stage(spark):
    rows = [(1, "a b c d e f g"), (2, "a b c d e f g"), (None, "a b c d e f g"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([rows[0], *rows[2:]], key=repr)


def test_held_out_labels_are_predicted(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scored = queries.line_quality_scores(spark, root).where("held_out")
    rows = scored.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").select("quality", "predicted").collect()
    assert sum(r.quality == r.predicted for r in rows) >= 0.93 * len(rows) > 40


def test_pipeline_ends_in_full_sequences(spark, data_dir):
    rows = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    tokens, most = rows.groupBy("sequence_id").sum("length").selectExpr("sum(`sum(length)`)", "max(`sum(length)`)").first()
    assert 0 < most <= 2048 < tokens
