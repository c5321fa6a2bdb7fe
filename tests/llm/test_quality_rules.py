"""Base measures against a direct count, and the rule on lines that documents of a host share."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from chargeline.llm import quality_rules
from chargeline.llm.jobs import table
from tests.llm.helpers import documents, odd_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = {}
    for i, w in enumerate(windows):
        seen.setdefault(w, []).append(i)
    repeated = {i + k for places in seen.values() if len(places) > 1 for i in places for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_measures_match_direct_counts(spark):
    made_up = [
        None, "", " \n\t", "one", "a b c d e a b c d e", "a a a a a a a a", "x y\nx y\n\n \nx y", "# * é|<ü> & %",
        " lead trail ", "a b c d e f " * 3000, "p q r s t u p q r s t v\x0bw", "😀 b c d e f g h i j 😀 b c d e",
    ]
    rows = list(enumerate(made_up)) + [tuple(r) for r in table(spark, odd_folder(), "documents").select("doc_id", "text").collect()]
    found = quality_rules.judge(documents(spark, rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    )
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(((i, *measured(t)) for i, t in rows), key=repr)


def body(i, n=12):
    return " ".join(f"word{i}x{k}" for k in range(n))


def test_shared_lines_go_and_depleted_documents_are_rejected(spark):
    rows = [(i, f"Menu Page {i}\n{body(i)}", "a") for i in range(12)]
    rows += [(20, "menu  page 7\n" * 5 + "x y z", "a")]  # nothing but the menu
    rows += [(30 + i, f"Menu Page {i}\n{body(i)}", "b") for i in range(5)]  # too few documents of this host
    docs = documents(spark, rows)
    judged = {r.doc_id: (r.removed_words, r.base_failed, r.kept) for r in quality_rules.judge(docs).collect()}
    assert all(judged[i] == (3, False, True) for i in range(12))
    assert judged[20][0] == 15 and not judged[20][2]
    assert all(judged[30 + i] == (0, False, True) for i in range(5))
    cleaned = {r.doc_id: r for r in quality_rules.clean(docs).collect()}
    assert cleaned[3].text == body(3) and cleaned[3].n_chars == len(body(3))
    assert cleaned[31].text == f"Menu Page 1\n{body(1)}"


def test_verdicts_do_not_depend_on_the_number_of_rows(spark):
    notice, sentence = body("notice"), body("sentence")
    lead = lambda i: notice if i < 24 else sentence if i < 34 else body(i)  # a tenth, a twenty-fourth, one
    once = documents(spark, [(i, f"{lead(i)}\nown{i}") for i in range(240)])
    often = once.crossJoin(spark.range(100)).withColumn("text", F.concat("text", F.lit("x"), "id")).drop("id")
    for docs in (once, often):
        rejected = quality_rules.judge(docs).where("NOT kept").select("doc_id").distinct()
        assert sorted(r.doc_id for r in rejected.collect()) == list(range(24))


def test_long_lines_count_too(spark):
    rows = [(i, f"{body('notice', 60)}\n{body(i, 12 if i < 15 else 60)}") for i in range(30)]
    judged = {r.doc_id: (r.removed_words, r.kept) for r in quality_rules.judge(documents(spark, rows)).collect()}
    assert judged == {i: (60, i >= 15) for i in range(30)}


def test_copies_of_one_text_count_once(spark):
    rows = [(i, f"{body(0)}\n{body(1)}") for i in range(50)]
    assert quality_rules.judge(documents(spark, rows)).where("kept AND removed_words = 0").count() == 50


def test_empty_table(spark):
    assert quality_rules.clean(documents(spark, [])).count() == 0
