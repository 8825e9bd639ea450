"""Surrogates of people's names. All people are made up for the tests."""

import itertools
import random

import pytest

from folio.llm import surrogates


@pytest.mark.parametrize(
    "text, names",
    [
        ("Dr 李明 said so. 李明说", ["李明"]),
        ("Mr محمد علي came", ["محمد", "علي"]),
        ("Mr राम शर्मा came", ["राम", "शर्मा"]),
        ("Mr John Smith wrote. SMITH paid for Smith's dog.", ["John", "Smith", "SMITH"]),
        ("Ms. O'Neil left", ["O'Neil"]),
        ("Then John Smith lives at home", ["John", "Smith"]),
        ("Mrs Fatima Khan met Mrs Zainab Khan", ["Fatima", "Zainab", "Khan"]),
    ],
)
def test_no_name_stays(text, names):
    new, counts = surrogates.replace_entities(text, b"folio")
    assert not any(n in new for n in names) and counts["name"] >= len(names)
    assert surrogates.replace_entities(text, b"folio")[0] == new != surrogates.replace_entities(text, b"other")[0]


def test_case_gender_and_script_are_kept():
    new = surrogates.replace_entities("Mr John Smith wrote. SMITH paid.", b"folio")[0].split()
    assert new[4] == new[2].upper() and new[1] in surrogates.MALE
    new = surrogates.replace_entities("Mrs Zainab Khan, Г-жа Зухра Иванова", b"folio")[0].split()
    assert new[1] in surrogates.FEMALE and new[4] in surrogates.FEMALE_CYRILLIC


def test_names_in_one_text_stay_apart_and_change():
    r = random.Random(7)
    made = ["".join(p) for p in itertools.product("BLM", "aeio", ["", "n", "ri"]) if len("".join(p)) > 1]
    for _ in range(30):
        names = r.sample([*made, *surrogates.FEMALE, *surrogates.MALE], 70)
        new, _ = surrogates.replace_entities(", ".join(f"{r.choice(['Mr', 'Mrs'])} {n} Xu" for n in names), b"key")
        first = [x.split()[1] for x in new.split(", ")]
        assert len(set(first)) == len(names) and not any(a == b for a, b in zip(first, names))


def test_ordinary_words_stay():
    text = "The Old House stood by the river. It was May, and Mark my words: 1,200 people in 12 towns."
    assert surrogates.replace_entities(text, b"key") == (text, {})
