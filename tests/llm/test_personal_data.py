from __future__ import annotations

import random
import re

import pytest

from rows import documents, nothing, prose
from tidewatch.llm.personal_data import find_personal_data, known_spans

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    """The forms as they are defined, tried at every place."""
    found = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text):
            digits = [int(c) for c in re.sub("[^0-9]", "", m[0])]
            doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            if (kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) < 256
                    or kind == "card" and 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


@pytest.mark.parametrize("seed", range(5))
def test_known_forms_in_random_characters(seed):
    rng = random.Random(seed)
    for _ in range(8000):
        text = "".join(rng.choices(["a", "b.", "%", "@", "a@b.c", ".", "1", "25", "+4", " ", "-", "(", "0.0.0.", "4111 1111 1111 111", "é"],
                                   k=rng.randint(1, 12)))
        assert known_spans(text) == plain_spans(text), text


def test_long_runs_take_little_time():
    text = "x" * 300_000 + "1" * 300_000 + "." * 9 + "1 " * 300_000 + "a@" * 100_000 + "+1" + " " * 300_000
    assert known_spans(text) == []


# Names and numbers are made up for the test.
def letters(spark):
    """Half of the customers have numbers of known form; the others' stand behind the same words."""
    texts = [f"{prose(i, 8)}\nCustomer phone: +49 30 55500{i:03}. {prose(i + 500, 5)}" for i in range(20)]
    texts += [f"Customer phone: 030/44{i:04} {prose(i, 9)}" for i in range(20, 26)]
    texts += [f"desk mobile 030/44{i:04} {prose(i, 9)}" for i in range(20, 26)]  # known by now, so "mobile" is learned
    texts += [f"desk mobile 0171-99{i:04}" for i in range(4)]
    texts += [f"order 2024{i:04} the the {prose(i, 3)}" for i in range(9)] + ["the +49 30 5550000", "the 77889900"]
    return documents(spark, texts), texts


def test_context_finds_what_has_no_known_form(spark):
    docs, texts = letters(spark)
    got = {r.doc_id: r for r in find_personal_data(docs).collect() if r.doc_id is not None}
    for i, text in enumerate(texts):
        hidden = re.search(r"(?<=phone: )030/\d+|(?<=mobile )[\d/-]+", text)
        known = ",".join(f"{k}:{s}:{e}" for k, s, e in plain_spans(text))
        assert got[i].known_spans == known
        assert got[i].spans == ",".join(filter(None, [known, f"other:{hidden.start()}:{hidden.end()}" if hidden else ""]))
        assert got[i].n_other == bool(hidden) and got[i].n_phone == known.count("phone")


def test_odd_rows(spark):
    docs = documents(spark)
    got = find_personal_data(docs).collect()
    assert len(got) == docs.count() and not any(r.spans for r in got)
    assert find_personal_data(nothing(spark)).collect() == []
