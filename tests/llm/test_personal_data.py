"""Rule spans against Python's regular expressions. All personal data here is made up for the test."""

from __future__ import annotations

import random
import re

from rowsmith.llm.personal_data import _FEATURES, PROPOSALS, _examples, _matches, find_personal_data, fit_phone_model

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _expected(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and _luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


def test_rules_and_learned_spans(documents):
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    parts = [lambda: "a.b%c@d-e.example.com", lambda: "x@y.z_q@r.s", lambda: f"{rng.randrange(300)}.2.003.{rng.randrange(300)}.7", lambda: "4111 1111-1111 1111",
             lambda: digits(rng.randrange(1, 22)), lambda: f"+1 ({digits(3)}) {digits(3)}-{digits(4)}", lambda: "+" + digits(10), lambda: "é 漢😀", lambda: " - ", lambda: "@",
             lambda: "1.2.3", lambda: "word"]
    rows = [(k, rng.choice([" ", ", ", ""]).join(rng.choice(parts)() for _ in range(rng.randrange(12)))) for k in range(400)]
    rows += [(1000, None), (None, "a@b.c"), (1001, "9" * 50_000), (1002, "a" * 100_000), (1003, "m@n.o " * 3_000), (1004, "a@b" + ".c" * 20_000),
             (1005, "call 555 123 4567 today"), (1005, "on 2024-10-12 10"), (1006, "tel (212) 555-0188.")]
    got = find_personal_data(documents(rows).selectExpr("*", "1 AS row")).collect()
    assert sorted((str(r.doc_id), [tuple(s) for s in r.sure_spans]) for r in got) == sorted((str(i), _expected(t)) for i, t in rows)
    assert all(set(r.sure_spans) <= set(r.spans) for r in got)
    assert [("phone", 4, 18)] in [[tuple(s) for s in r.spans] for r in got if r.doc_id == 1006]


def test_digits_between_separators(documents):
    """Each number stands alone in its text, in groups of one or two digits."""
    number = "4111111111111111"
    cards = [mark.join(number[k : k + size] for k in range(0, 16, size)) for size in (1, 2) for mark in " -"]
    phones = [mark.join(["06", "12", "34", "56", "78"]) for mark in (" ", "-", ") ")] + ["0 6 1 2 3 4 5 6 7 8"]
    rows = list(enumerate(cards + ["pay " + card for card in cards] + ["1.2.3.4"]))
    got = {r.doc_id: [tuple(s) for s in r.sure_spans] for r in find_personal_data(documents(rows)).collect()}
    assert got == {k: _expected(text) for k, text in rows} and all(got.values())
    found = documents(list(enumerate(phones))).select("text", _matches("digits", PROPOSALS["digits"]).alias("found")).collect()
    assert [[x.value for x in r.found or []] for r in found] == [[r.text] for r in found]


def test_a_document_has_the_same_spans_alone_and_among_others(documents):
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    corpus = [(k, f"call +1 ({digits(3)}) {digits(3)}-{digits(4)} by 2024-10-{k % 20 + 10} 10, order 4111 1111 1111 1111") for k in range(200)]
    few = [(900, "tel (212) 555-0188."), (901, "call 555 123 4567 today"), (902, "on 2024-10-12 10"), (903, None)]
    model = fit_phone_model(documents(corpus))
    spans = lambda rows, model: {r.doc_id: r.spans for r in find_personal_data(documents(rows), model).collect() if r.doc_id >= 900}
    alone = {k: v for row in few for k, v in spans([row], model).items()}
    assert alone == spans(corpus + few, model) == spans(few, model) and [tuple(s) for s in alone[900]] == [("phone", 4, 18)]
    assert fit_phone_model(documents(few)) is None and not any(spans(few, None).values())


def test_every_clear_case_is_learned_from(spark):
    features = [f"double(id % 3) AS {name}" for name in _FEATURES]
    groups = spark.range(30_000).selectExpr("id AS row", "0 AS start", "'digits' AS kind", "'1' AS value", "if(id % 2 = 0, 'phone', 'card') AS meets", *features)
    assert {r.label: r.n for r in _examples(groups).groupBy("label").sum("n").toDF("label", "n").collect()} == {0.0: 15_000, 1.0: 15_000}


def test_empty_table(documents):
    assert find_personal_data(documents([])).count() == 0
