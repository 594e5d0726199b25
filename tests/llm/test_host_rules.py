"""Host rules against a plain Python count."""

from __future__ import annotations

import re

from shoplake.llm.host_rules import apply_host_rules, beta_prior

SCHEMA = "doc_id long, text string, source string, n_words string"


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(hit))


TEXTS = [None, "", "  \n\t ", "one", "a b c d e", "a b c d e f", "a a a a a a a a a a a a",
         "x y z w v q x y z w v", "é# ü| b *c\n\n\nsame line\nsame line\n same line\nsame line",
         " ".join(f"w{i}" for i in range(5000)), "p q r s t u " * 300,
         "a b c d e 1 a b c d e 2 b c d e 1 a"]


def test_counts_equal_plain_python(spark):
    rows = [(i, t, "h", "extra") for i, t in enumerate(TEXTS)] + [(1, "", None, None)]
    got = apply_host_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        counts = expected(TEXTS[r.doc_id])
        assert tuple(r)[1:6] == counts, TEXTS[r.doc_id]
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])


def test_bad_host_loses_its_good_documents_and_small_hosts_are_shrunk(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = ([(i, good, "fine", None) for i in range(200)]
            + [(1000 + i, "bad" if i else good, "spam", None) for i in range(200)]
            + [(2000, "bad", "tiny", None), (2001, good, None, None)])
    got = {r.doc_id: r for r in apply_host_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0].kept and got[2001].kept
    assert not got[1000].base_failed and not got[1000].kept
    assert got[2000].host_failure_rate < 0.995 and got[1000].host_failure_rate > 0.98


def test_empty_table_and_prior_without_failures(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert apply_host_rules(empty).count() == 0
    hosts = spark.createDataFrame([(10, 0), (5, 0)], "n long, failed long")
    assert beta_prior(hosts) == (0.0, 1.0)
