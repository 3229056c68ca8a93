import itertools
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.tables import ODD, documents
from wattgrid.llm import surrogates

KEY = b"made up for the tests"
# Made-up personal data and secrets.
ENTITIES = {
    "email": ["ann.lee@mail.example.com", "ANN.LEE@MAIL.EXAMPLE.COM", "x_1@a-b.example.org"],
    "secret": ["24be64439e3e49cf46b2d7c90f3602a3d0b907ff", "24BE64439E3E49CF46B2D7C90F3602A3D0B907FF", "AKIA" + "Q7" * 8],
    "iban": ["DE89 3704 0044 0532 0130 00"], "card": ["4539 1488 0343 6467", "4539148803436467"],
    "ip": ["192.168.10.1"], "ssn": ["078-05-1120"],
    "phone": ["+1 (974) 555-3436", "+49 30 1234567", "(212) 555-0187"],
    "name": ["Anna Petrova", "John Smith-Jones", "Иван Петров"],
}


def test_permutations_are_one_to_one_and_change_everything():
    for sizes in ([7], [3, 4], [5, 2, 6]):
        rows = list(itertools.product(*map(range, sizes)))
        images = [tuple(surrogates.permute(row, sizes, KEY, "test")) for row in rows]
        assert sorted(images) == rows and all(a != b for a, b in zip(rows, images, strict=True))


def test_every_kind_keeps_its_kind_and_form():
    shape = lambda t: re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "9", t))
    for kind, texts in ENTITIES.items():
        for text in texts:
            new, kinds = surrogates.replace_entities(f"see {text}, please", KEY)
            again, kinds_again = surrogates.replace_entities(new, KEY)
            assert kinds == kinds_again == [kind], (text, new)
            assert text not in new and new.startswith("see ") and new.endswith(", please")
            if kind not in ("secret", "ip", "name"):
                assert shape(new) == shape(f"see {text}, please")


def test_cards_stay_valid_and_names_keep_gender_and_script():
    new = surrogates.surrogate("card", "4539 1488 0343 6467", KEY)
    digits = [int(c) for c in new if c.isdigit()]
    assert surrogates.luhn_digit(digits[:-1]) == digits[-1] and new.count(" ") == 3
    for name in ENTITIES["name"]:
        given = surrogates.surrogate("name", name, KEY).split()[0]
        assert given != name.split()[0]
        assert given in next(names for names in surrogates.GIVEN_NAMES if name.split()[0] in names)


def test_a_key_of_letters_alone_is_found():
    # Made-up keys without a digit, in texts that have no other entity.
    for secret in ("AKIA" + "QZ" * 8, "ASIA" + "QZ" * 8):
        new, kinds = surrogates.replace_entities(f"the key is {secret}", KEY)
        assert kinds == ["secret"] and secret not in new


def test_a_person_keeps_one_surrogate_throughout_a_text():
    # Made-up people.
    text = "Petrova called. Anna Petrova and Ms Petrova are one; so are PETROVA and Anna. Annabel is not."
    new, kinds = surrogates.replace_entities(text, KEY)
    given, surname = surrogates.surrogate("name", "Anna Petrova", KEY).split()
    assert new == (f"{surname} called. {given} {surname} and Ms {surname} are one; so are {surname.upper()} and {given}. "
                   "Annabel is not.")
    assert kinds == ["name"] * 5


def test_names_are_found_by_list_title_and_introduction():
    # Made-up people.
    for text, names in (("ask Kevin Brown", "Kevin Brown"), ("ask Dr. Zorblatt", "Zorblatt"), ("Frau Quendel kam", "Quendel"),
                        ("my name is Zilpah Quendel", "Zilpah Quendel"), ("John F. O'Hara", "John Hara"),
                        ("Jean-Pierre van den Berg", "Jean Pierre Berg")):
        new, kinds = surrogates.replace_entities(text, KEY)
        assert kinds == ["name"] and not set(names.split()) & set(re.findall(r"\w+", new)), (text, new)


def test_a_phone_number_has_one_surrogate_in_all_spellings():
    # Made-up numbers.
    for same in (["+1 (974) 555-3436", "+1 974-555-3436", "+19745553436", "(974) 555-3436"],
                 ["+49 30 1234567", "+49 (0) 30 123 4567"]):
        new = [re.sub(r"\(0\)|\D", "", surrogates.replace_entities(t, KEY)[0])[-9:] for t in same]
        assert len(set(new)) == 1 and new[0] != re.sub(r"\D", "", same[0])[-9:]


def test_an_account_has_one_valid_surrogate_in_all_spellings():
    # A made-up account, right and with a wrong check digit.
    spaced, wrong = "DE89 3704 0044 0532 0130 00", "DE88370400440532013000"
    new, joined = (surrogates.surrogate("iban", t, KEY) for t in (spaced, spaced.replace(" ", "")))
    valid = lambda t: int("".join(str(int(c, 36)) for c in t[4:] + t[:4])) % 97 == 1
    assert new.replace(" ", "") == joined != spaced.replace(" ", "") and [len(p) for p in new.split()] == [4, 4, 4, 4, 4, 2]
    assert valid(joined) and joined.startswith("DE") and not valid(surrogates.surrogate("iban", wrong, KEY))


def test_letters_of_any_script_are_replaced():
    # Made-up addresses and people.
    for text in ("张伟@例子.cn", "สมชาย@ตัวอย่าง.th", "ŁŻ@ść.pl", "ask Łukasz Nowak", "ask Zhang Wei", "Contact: Zilpah Quendel"):
        new, kinds = surrogates.replace_entities(text, KEY)
        old = re.findall(r"\w+", re.sub("ask |Contact: |[.]\\w+$", "", text))
        assert len(kinds) == 1 and not set(old) & set(re.findall(r"\w+", new)), (text, new)


def test_two_entities_never_get_one_surrogate():
    new, kinds = surrogates.replace_entities("from 10.0.0.1 to 10.0.0.01", KEY)
    assert kinds == ["ip", "ip"] and len(set(new.split()) - {"from", "to"}) == 2
    seen = {("ssn", surrogates.surrogate("ssn", "078-05-1120", KEY)): "another one"}
    assert surrogates._distinct("ssn", "078-05-1120", seen, KEY) not in {new for _, new in list(seen)[:1]}


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.one_of(st.sampled_from([
    "10.0.0.1", "010.0.0.01", "+1 ", "(974) 555-3436", "078-05-1120", "4539 1488 0343 6467", "Anna", "Dr. ", "Name: ", "O'Hara", "DE89 3704 0044",
    "0532 0130 00", "@", ".cn", "例", "AKIA", "Q7" * 8, "ſ", "ǅ", "İ", " "]), st.text(max_size=5))).map("".join))
def test_no_text_stops_the_replacement(text):
    new, kinds = surrogates.replace_entities(text, KEY)
    assert kinds or new == text


def test_neighbouring_entities_are_told_apart():
    _, kinds = surrogates.replace_entities("+1 (974) 555-3436 96.153.118.61 +49 30 12345 96.153.118.61 4785380592391139", KEY)
    assert kinds == ["phone", "ip", "phone", "ip", "card"]


def test_one_entity_has_one_surrogate_everywhere(spark):
    rows = [(k, f"write to user{k % 50}@mail.example.com") for k in range(200)]
    found = surrogates.with_surrogates(documents(spark, rows), KEY).collect()
    by_user = {(r["doc_id"] % 50, r["text"]) for r in found}
    assert len(by_user) == 50 and len({t for _, t in by_user}) == 50
    assert all(r["entities"] == {"email": 1} for r in found)
    other = surrogates.with_surrogates(documents(spark, rows[:1]), b"another key").first()["text"]
    assert other not in {t for _, t in by_user}


def test_odd_rows_and_an_empty_table(spark):
    docs = documents(spark, ODD).withColumn("kind", F.lit("own"))
    found = surrogates.with_surrogates(docs, KEY)
    assert found.drop("entities").exceptAll(docs).count() == 0 and found.count() == len(ODD)
    assert surrogates.with_surrogates(documents(spark, []), KEY).count() == 0
