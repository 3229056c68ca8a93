"""Replacing personal data and secrets by surrogates of the same kind.

Each detected entity is replaced by a made-up one of the same form: digits
stay digits, letters keep their case and script, a valid card number stays
valid, a given name becomes one of the same gender and script.  Surrogates
come from a keyed permutation of all texts of an entity's form.  So the same
entity gets the same surrogate everywhere, different entities get different
ones, and nobody without the key can go back.  No table of entities is
needed, so nothing is shuffled.
"""

from __future__ import annotations

import hashlib
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.session import ship_package
from wattgrid.sources.tables import read_table

KEY_SETTING = "spark.wattgrid.surrogates.key"
ROUNDS = 6

# Letters that may replace one another, so that surrogates stay pronounceable and in their script.
LETTER_CLASSES = (
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "0123456789",
    "àâäáãåèéêëìíîïòóôöõøùúûü", "ÀÂÄÁÃÅÈÉÊËÌÍÎÏÒÓÔÖÕØÙÚÛÜ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρσςτφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
)
_CLASS_OF = {c: letters for letters in LETTER_CLASSES for c in letters}


@lru_cache(maxsize=10_000)
def class_of(sign: str) -> str:
    """The signs that may replace a letter or digit, itself included; none for other signs.

    Beyond LETTER_CLASSES these are the signs of the same kind (capital,
    small, letter, digit) in its row of 128 code points.
    """
    if sign in _CLASS_OF or not sign.isalnum():
        return _CLASS_OF.get(sign, "")
    row, kind = ord(sign) & ~0x7F, unicodedata.category(sign)
    return "".join(c for c in map(chr, range(row, row + 128)) if unicodedata.category(c) == kind and c not in _CLASS_OF)

# Given names by gender and script; a name is replaced by another of its own list.  Names that are
# more often words or places (Will, May, Paris) are left to titles and introductions.
GIVEN_NAMES = tuple(tuple(names.split()) for names in (
    """Abigail Adriana Agnes Aisha Alexandra Alice Alicia Alina Allison Amanda Amber Amelia Amy Ana Andrea Angela
    Angelika Anita Anja Ann Anna Anne Annette Antonia Ashley Astrid Aurélie Barbara Beatrice Beatriz Bernadette
    Beth Birgit Brenda Brigitte Brittany Camille Carla Carmen Carol Caroline Catherine Cecilia Chantal Charlotte
    Cheryl Chiara Chloé Christina Christine Claire Clara Claudia Cristina Cynthia Céline Daniela Danielle
    Deborah Denise Diana Diane Donna Doris Dorothy Elena Elisabeth Elizabeth Ella Ellen Emily Emma Erika Esther
    Eva Evelyn Fatima Fernanda Fiona Frances Francesca Franziska Françoise Frida Gabriela Gabriele Gisela Giulia
    Gloria Hannah Heather Heidi Heike Helen Helena Hélène Ingrid Irene Isabel Isabella Isabelle Jacqueline Jana
    Jane Janet Janice Jessica Joan Joanna Josephine Joyce Juana Judith Judy Julia Julie Karen Karin Katarina
    Kate Katharina Katherine Kathleen Katja Kelly Kimberly Kirsten Kristina Larissa Laura Lauren Lena Leonie
    Leticia Lina Linda Lisa Lorraine Louise Lucia Lucy Lucía Luisa Léa Magdalena Manon Margaret Margarita Maria
    Marie Marina Marion Marta Martha Martina Martine Mary María Mathilde Megan Melanie Melissa Mercedes Mia
    Michelle Monika Monique Mónica Nancy Natalia Natalie Nathalie Nicole Nina Nora Olga Olivia Pamela Patricia
    Paula Petra Pilar Priya Rachel Rebecca Renate Ricarda Rita Roberta Rosa Rosalie Ruth Sabine Samantha Sandra
    Sara Sarah Sharon Shirley Silvia Simone Sofia Sofía Sonja Sophia Sophie Stephanie Susan Susanne Svetlana
    Sylvie Tamara Tanja Tatiana Teresa Theresa Tiffany Ulrike Ursula Valentina Valérie Vanessa Vera Verónica
    Victoria Virginie Yolanda Yvonne Zoe""",
    """Aaron Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alex Alexander Alfred Ali Andreas
    Andrew Andrés Anthony Antoine Anton Antonio Arnold Arthur Benjamin Bernard Bernd Björn Bob Brandon Brian
    Bruce Bruno Bryan Carl Carlos Charles Christian Christoph Christophe Christopher Claude Craig Daniel David
    Dennis Derek Diego Dieter Dirk Donald Douglas Dylan Eduardo Edward Emmanuel Enrique Eric Erik Ernst Ethan
    Eugene Fabian Felipe Felix Fernando Florian Francesco Francis Francisco Frank Franz François Friedrich Fritz
    Frédéric Gabriel Gary Gavin Georg George Gerald Gerhard Giovanni Giuseppe Gordon Graham Gregory Guillaume
    Gustav Gérard Hans Harold Harry Hassan Hector Heinrich Helmut Henri Henry Herbert Hermann Horst Howard Hugo
    Ian Ibrahim Ignacio Igor Isaac Ivan Jack Jacob Jacques Jakob James Jan Jason Javier Jean Jeffrey Jens Jeremy
    Jerry Jesús Joachim Joaquín Joe Johann Johannes John Jonas Jonathan Jorge Joseph Joshua José Juan Julien
    Julio Justin Jürgen Karl Keith Kenneth Kevin Klaus Kurt Kyle Lars Laurent Lawrence Leonard Liam Logan Louis
    Luca Lucas Luis Lukas Luke Manfred Manuel Marc Marcel Marco Marcus Mario Markus Martin Mateo Matteo Matthew
    Matthias Maurice Max Maximilian Michael Michel Miguel Mohamed Mohammed Muhammad Nathan Neil Nicholas Nicolas
    Nils Noah Olaf Oliver Olivier Oscar Otto Pablo Pascal Patrick Paul Pedro Peter Philip Philippe Pierre Rafael
    Raj Ralf Ralph Ramón Raymond Raúl René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf Ronald
    Russell Ryan Samuel Scott Sean Sebastian Sergio Simon Stefan Stephen Steven Stuart Sven Terry Theodore
    Thierry Thomas Timothy Tobias Tom Tyler Ulrich Uwe Vincent Vladimir Walter Wayne Werner Wilhelm William
    Wolfgang Xavier Yusuf Yves Zachary""",
    """Александра Алина Алла Анастасия Анна Валентина Валерия Вера Вероника Виктория Галина Дарья Евгения Екатерина
    Елена Елизавета Инна Ирина Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда Наталия
    Наталья Нина Оксана Ольга Полина Раиса Светлана София Тамара Татьяна Юлия Яна""",
    """Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир
    Владислав Вячеслав Геннадий Георгий Григорий Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин
    Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман Сергей Станислав Степан Фёдор Юрий Ярослав""",
    # Polish.
    "Agnieszka Bożena Ewa Grażyna Katarzyna Małgorzata Zofia",
    "Andrzej Grzegorz Jarosław Krzysztof Łukasz Paweł Stanisław Tomasz Wojciech",
    # Family names of languages that put them first.
    "Chen Huang Liu Nakamura Nguyen Suzuki Tanaka Tran Wang Watanabe Yamamoto Zhang Zhao Zhou",
))
_NAMES_OF = {name: names for names in GIVEN_NAMES for name in names}


def _one_of(names: Iterable[str]) -> str:
    """A pattern for any of the names, sorted by first letter so that most words are ruled out at once."""
    ordered = sorted(names)
    return "|".join(f"{first}(?:{'|'.join(n[1:] for n in rest)})" for first, rest in groupby(ordered, lambda n: n[0]))


# In Latin Extended-A capital and small letters take turns.
_EXTENDED = [chr(c) for c in range(0x100, 0x180)]
_UPPER = "A-ZÀ-ÖØ-ÞА-ЯЁΑ-Ω" + "".join(c for c in _EXTENDED if c.isupper())
_LOWER = "a-zß-öø-ÿа-яёα-ω" + "".join(c for c in _EXTENDED if c.islower())
_GIVEN = rf"(?:{_one_of(_NAMES_OF)})(?![{_LOWER}])"
_INITIALS = rf"(?:[{_UPPER}]\. ?)*"
_PARTICLES = "(?:(?:van|von|de|der|den|del|della|di|da|dos|du|la|le|ten|zu|bin|al) )*"
_SURNAME = (rf"{_PARTICLES}(?:[ODL]['’])?[{_UPPER}][{_LOWER}]+(?:[{_UPPER}][{_LOWER}]+)?"
            rf"(?:-[{_UPPER}][{_LOWER}]+)*")
_TITLE = (r"(?:Mr|Mrs|Ms|Miss|Mx|Dr|Prof|Professor|Sir|Herrn?|Frau|Monsieur|Madame|Mademoiselle|Mme|Mlle|Señor|Señora|Señorita"
          r"|Sra?|Srta|Don|Doña|Signora?|г-н|г-жа|[Гг]осподин|[Гг]оспожа)(?:\. ?| )")
_INTRODUCTION = (r"(?:[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]on nom est|[Mm]e llamo|[Mm]i nombre es"
                 r"|[Мм]еня зовут)\s+")
# Labels of forms, bylines and signatures; what follows counts as a name only if it has two parts.
_LABEL = (r"(?:(?:[Ff]ull )?[Nn]ame|NAME|[Cc]ontact(?: person)?|[Aa]uthor|[Pp]atient|[Cc]ustomer|[Ee]mployee|[Ss]igned|[Kk]ontakt"
          r"|[Aa]nsprechpartner(?:in)?|[Aa]utor|[Nn]om|[Nn]ombre|[Cc]liente?|[Кк]онтакт|[Аа]втор|[Ии]мя): ?")
# What tells that a name follows; it stays.
_LEAD = rf"(?:{_INTRODUCTION}(?:{_TITLE})*|(?:{_TITLE})+)"

# Letters and digits, also with the vowel signs of the scripts of India and South-East Asia.
_SIGNS = r"\w\u0300-\u036F\u0900-\u0EFF"

# Kinds of entities in order of precedence, with the pattern of each.
PATTERNS = {
    "email": rf"(?<![{_SIGNS}.+-])[{_SIGNS}.+-]+@[{_SIGNS}-]+(?:\.[{_SIGNS}-]+)+",
    "secret": r"(?<![0-9A-Za-z])(?:(?=[0-9a-f]*[0-9])(?=[0-9a-f]*[a-f])[0-9a-f]{32,}"
              r"|(?=[0-9A-F]*[0-9])(?=[0-9A-F]*[A-F])[0-9A-F]{32,}"
              r"|(?:AKIA|ASIA)[0-9A-Z]{16}|(?:ghp|gho|sk|pk|xoxb)[_-][0-9A-Za-z_-]{16,})(?![0-9A-Za-z])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "card": r"(?<![\d.-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?![\d-]|\.\d)",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    # The second form has no fixed length, so it must not run on into an address behind it.
    "phone": r"(?<![\w+])(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
             r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?(?!(?:\d{1,3}\.){3}\d)\d{2,4}){1,4}"
             r"|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\w-])",
    "name": rf"\b(?:{_LEAD}{_INITIALS}{_SURNAME}(?: {_INITIALS}{_SURNAME})?|{_LABEL}{_INITIALS}{_SURNAME} {_INITIALS}{_SURNAME}|{_GIVEN}(?:[ -]{_GIVEN})* {_INITIALS}{_SURNAME})",
}
_ENTITY = re.compile("|".join(f"(?P<{kind}>{p.replace(chr(92) + '1', '(?P=gap)').replace('([ -]?)', '(?P<gap>[ -]?)')})"
                              for kind, p in PATTERNS.items()))
# The start of a token by which its issuer is known; it stays.
_ISSUER = re.compile("AKIA|ASIA|[a-z]+[_-]|")
_LEADS = re.compile(f"{_LEAD}|{_LABEL}|")
_CAPITALIZED = re.compile(rf"(?<!\w)[{_UPPER}]\w+")
# Country codes of one and two digits; all others have three.
_COUNTRY = re.compile("1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}")
# An entity has a digit, an at sign, an issuer's mark, a listed name or a title; texts without any are not searched.
_HINT = re.compile(rf"\d|@|AKIA|ASIA|(?:ghp|gho|sk|pk|xoxb)[_-]|\b(?:{_GIVEN}|{_LEAD}|{_LABEL})")


def _scramble(digits: list[int], sizes: list[int], key: bytes, kind: str, back: bool) -> list[int]:
    """Two halves of the digits shift one another in turns; ``back`` undoes it."""
    digits, half, sign = list(digits), (len(digits) + 1) // 2, -1 if back else 1
    for turn in range(ROUNDS)[::sign]:
        own, other = (range(half), range(half, len(digits))) if turn % 2 == 0 else (range(half, len(digits)), range(half))
        said = f"{kind}/{turn}/{sizes}/{[digits[i] for i in other]}".encode()
        noise = hashlib.blake2b(said, key=key, digest_size=64).digest()
        for n, i in enumerate(own):
            if n and n % 16 == 0:
                noise = hashlib.blake2b(noise, key=key, digest_size=64).digest()
            at = 4 * (n % 16)
            digits[i] = (digits[i] + sign * int.from_bytes(noise[at: at + 4], "big")) % sizes[i]
    return digits


def permute(digits: list[int], sizes: list[int], key: bytes, kind: str) -> list[int]:
    """A keyed permutation of all digit rows with these sizes that leaves none as it is.

    Between scrambling and unscrambling, the first digit moves on by one.
    """
    if not digits:
        return []
    first, *rest = _scramble(digits, sizes, key, kind, back=False)
    return _scramble([(first + 1) % sizes[0], *rest], sizes, key, kind, back=True)


def same_form(text: str, key: bytes, kind: str) -> str:
    """Another text of the same form: letters and digits change within their class, all else stays."""
    at = [i for i, c in enumerate(text) if class_of(c)]
    classes = [class_of(text[i]) for i in at]
    new = permute([c.index(text[i]) for i, c in zip(at, classes, strict=True)], [len(c) for c in classes], key,
                  kind + re.sub(r"\w", "", text))
    out = list(text)
    for i, c, k in zip(at, classes, new, strict=True):
        out[i] = c[k]
    return "".join(out)


def luhn_digit(digits: list[int]) -> int:
    """The check digit that follows these digits of a card number."""
    doubled = [d * 2 - 9 * (d > 4) if i % 2 == 0 else d for i, d in enumerate(reversed(digits))]
    return -sum(doubled) % 10


def _card(text: str, key: bytes) -> str:
    digits = [int(c) for c in text if c.isdigit()]
    # The last digit keeps its distance from the right check digit: valid stays valid, wrong stays wrong.
    wrong_by = (digits[-1] - luhn_digit(digits[:-1])) % 10
    new = permute(digits[:-1], [10] * (len(digits) - 1), key, "card")
    new.append((luhn_digit(new) + wrong_by) % 10)
    row = iter(new)
    return "".join(str(next(row)) if c.isdigit() else c for c in text)


def iban_check(country: str, account: str) -> int:
    """The two check digits of an account number."""
    return 98 - int("".join(str(int(c, 36)) for c in account + country + "00")) % 97


def _iban(text: str, key: bytes) -> str:
    # Spaces do not count, so an account has one surrogate however it is written.  The country stays.
    plain = text.replace(" ", "")
    country, account = plain[:2], plain[4:]
    new = same_form(account, key, "iban" + country)
    # As with cards, right check digits stay right and wrong ones wrong.
    check = (iban_check(country, new) + int(plain[2:4]) - iban_check(country, account) - 2) % 97 + 2
    row = iter(f"{country}{check:02}{new}")
    return "".join(c if c == " " else next(row) for c in text)


def _ip(text: str, key: bytes) -> str:
    parts = text.split(".")
    new = permute([int(p) for p in parts], [256] * 4, key, "ip")
    # Zeros in front stay, so that another spelling stays another one.
    return ".".join("0" * (len(p) - len(str(int(p)))) + str(n) for p, n in zip(parts, new, strict=True))


def _secret(text: str, key: bytes) -> str:
    letters = next((x for x in ("0123456789abcdef", "0123456789ABCDEF") if set(text) <= set(x)), None)
    if letters is None:
        issuer = _ISSUER.match(text)[0]
        return issuer + same_form(text[len(issuer):], key, "secret")
    return "".join(letters[d] for d in permute([int(c, 16) for c in text], [16] * len(text), key, "secret"))


def _email(text: str, key: bytes) -> str:
    # Only names change: the host's last part stays, and people of one host keep a common host.
    user, _, host = text.partition("@")
    name, _, top = host.rpartition(".")
    return f"{same_form(user, key, 'user')}@{same_form(name, key, 'host')}.{top}"


def _phone(text: str, key: bytes) -> str:
    # Only digits count, so a number has one surrogate however it is written.  The country and a "(0)" behind it stay.
    digits = re.sub(r"\(0\)|\D", "", text)
    country = _COUNTRY.match(digits) if text.startswith("+") else None
    fixed = len(country[0]) if country else 0
    new = permute([int(d) for d in digits[fixed:]], [10] * (len(digits) - fixed), key, "phone")
    row = iter(digits[:fixed] + "".join(map(str, new)))
    return re.sub(r"\(0\)|\d", lambda m: m[0] if m[0] == "(0)" else next(row), text)


def _name_part(word: str, key: bytes, given: bool) -> str:
    if not word[0].isupper():
        return word
    if given and word in _NAMES_OF:
        order = _in_key_order(_NAMES_OF[word], key)
        return order[(order.index(word) + 1) % len(order)]
    new = same_form(word, key, "surname")
    # Listed names are surrogates of listed names only, so that no two given names get the same one.
    while given and new in _NAMES_OF:
        new = same_form(new, key, "surname")
    return new


@lru_cache(maxsize=100)
def _in_key_order(names: tuple[str, ...], key: bytes) -> list[str]:
    return sorted(names, key=lambda n: hashlib.blake2b(n.encode(), key=key).digest())


def _name(text: str, key: bytes) -> str:
    # Each part has its own surrogate, so a person is the same one under the surname alone.
    lead = _LEADS.match(text)[0]
    given, gap, surname = text[len(lead):].rpartition(" ")
    return lead + re.sub(r"\w+", lambda m: _name_part(m[0], key, True), given) + gap + re.sub(
        r"\w+", lambda m: _name_part(m[0], key, False), surname)


def _people(names: Iterable[str], key: bytes) -> dict[str, str]:
    """The surrogate of each part of the names, also in capitals."""
    parts = {}
    for text in names:
        at = len(_LEADS.match(text)[0])
        for old, new in zip(re.findall(r"\w+", text[at:]), re.findall(r"\w+", surrogate("name", text, key)[at:]), strict=True):
            if len(old) > 1 and old[0].isupper():
                parts.setdefault(old, new)
                parts.setdefault(old.upper(), new.upper())
    return parts


_MAKERS = {
    "email": _email, "secret": _secret, "iban": _iban, "card": _card, "ip": _ip, "name": _name, "phone": _phone,
}


@lru_cache(maxsize=10_000)
def surrogate(kind: str, text: str, key: bytes) -> str:
    """The surrogate of an entity."""
    make = _MAKERS.get(kind)
    return make(text, key) if make else same_form(text, key, kind)


def _distinct(kind: str, old: str, seen: dict[tuple[str, str], str], key: bytes) -> str:
    """The surrogate of an entity, or the next one if another entity of the text has it already."""
    new = surrogate(kind, old, key)
    for _ in range(len(seen) + 1):
        if seen.setdefault((kind, new), old) == old:
            break
        new = surrogate(kind, new, key)
    return new


def replace_entities(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with surrogates, and the kinds of its entities in order.

    Once a person's name is found, its parts are replaced wherever else they
    stand alone in the text.
    """
    if not _HINT.search(text):
        return text, []
    found = [(m.lastgroup if m.lastgroup != "gap" else "card", m) for m in _ENTITY.finditer(text)]
    people = _people([m[0] for kind, m in found if kind == "name"], key)
    kinds, seen, out, at = [], {}, [], 0

    def mention(match: re.Match) -> str:
        if match[0] in people:
            kinds.append("name")
        return people.get(match[0], match[0])

    def between(end: int) -> str:
        return _CAPITALIZED.sub(mention, text[at:end]) if people else text[at:end]

    for kind, match in found:
        out.append(between(match.start()))
        kinds.append(kind)
        out.append(_distinct(kind, match[0], seen, key))
        at = match.end()
    return "".join([*out, between(len(text))]), kinds


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``entities``: the number of replaced entities by kind.

    Null and empty texts stay as they are, with no entities.  All rows and
    other columns are kept; an empty table stays empty.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("entities")
    at = docs.columns.index("text")
    schema = T.StructType([*docs.schema, T.StructField("entities", T.MapType(T.StringType(), T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text in batch.column(at):
                new, kinds = replace_entities(text.as_py(), key) if text.is_valid else (None, [])
                texts.append(new)
                counts.append([(kind, kinds.count(kind)) for kind in PATTERNS if kind in kinds])
            columns = list(batch.columns)
            columns[at] = pa.array(texts, batch.schema[at].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.map_(pa.string(), pa.int32()))],
                                             names=schema.names)

    return docs.mapInArrow(run, schema)


def replace_document_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates for personal data, under the key in the session's KEY_SETTING.

    Without a key in the session one is drawn for this run.
    """
    key = spark.conf.get(KEY_SETTING, None)
    secret = key.encode() if key else os.urandom(32)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return with_surrogates(docs, secret[:64]).withColumn(
        "n_entities", F.aggregate(F.map_values("entities"), F.lit(0), lambda a, x: a + x))
