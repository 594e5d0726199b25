"""Personal data: fixed forms against Python's regular expressions, learned contexts, redaction.

All names, numbers and secrets below are made up for the tests.
"""

from __future__ import annotations

import re
from hashlib import sha256

from shoplake.llm.private_data import find_private_data, private_data_report, redact_private_data

SCHEMA = "doc_id long, text string, key string, spans string"
FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
TEXTS = [None, "", "é a@b.co,_x@c.d.e_y@z.q+w@x.y 1.2.3.4.5.6.7.8 0255.1.1.001 256.1.1.1", "4111 1111-1111 1111 and 4111111111111112",
         "+1 (319) 555-5132 or +12 +1234567.8 ++49 30 1234-5678-", "9" * 30_000 + " " + "1-2 " * 3000,
         "a" * 50_000 + "@", "x@y x@y.z@w.v 😀 q@r.st", "4111111111111111 4111111111111111", "1.2.3.4@a.bc 12.34.56.78-90"]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    out = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def test_fixed_forms_equal_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "k", "s") for i, t in enumerate(TEXTS)] + [(None, TEXTS[2], "", "")], SCHEMA)
    got = private_data_report(docs).collect()
    assert len(got) == len(TEXTS) + 1
    for r in got:
        want = expected(TEXTS[2 if r.doc_id is None else r.doc_id])
        assert r.base_sha256 == sha256(",".join(want).encode()).hexdigest(), (r.doc_id, want, r.spans)
        assert r.spans.split(",")[:len(want)] == (want or r.spans.split(",")[:0])
        assert r.n_email == sum(w.startswith("email") for w in want)


def test_contexts_of_seeds_find_unseen_identifiers(spark):
    rows = [(i, f"please contact user{i}@mail.example now", "", "") for i in range(20)]
    rows += [(100, "please contact AGENT-0042-XK9 now", "", ""), (101, "released in version 20.04.11-beta7 today", "", "")]
    rows += [(200 + i, f"released in version 20.04.{i}-stable now", "", "") for i in range(5)]
    got = {r.id: r.identifier for r in find_private_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [tuple(s) for s in got[100]] == [(15, 29)]
    assert not got[101] and not got[0]


def test_redaction_keeps_all_else(spark):
    rows = [(1, "é write a@b.co or 4111 1111 1111 1111!", "k", "s"), (1, "write no one", "k", "s"), (2, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = redact_private_data(docs)
    assert got.schema == docs.schema
    assert {r.text for r in got.collect()} == {"é write <email> or <card>!", "write no one", None}
    assert redact_private_data(docs.limit(0)).count() == 0
