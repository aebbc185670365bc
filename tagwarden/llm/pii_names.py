"""Detect person names, infer their gender and script, and generate matching surrogates."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Script(NamedTuple):
    """Common names in one script, plus the letters and suffixes used to generate synthetic names."""

    female: str
    male: str
    family: str
    consonants: str
    vowels: str
    endings: dict[str, str]


# Family names are listed without their gender suffix. Unlisted scripts fall back to Latin names.
SCRIPTS = {
    "Cyrillic": Script(
        female="Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        male="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        family="Волков Козлов Лебедев Морозов Новиков Орлов Попов Соколов",
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        endings={"female": "на", "male": "мир", "family": "нов"},
    ),
    "Greek": Script(
        female="Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
        male="Γεώργιος Γιάννης Δημήτριος Κωνσταντίνος Νίκος Παναγιώτης",
        family="Αγγελόπουλ Αντωνόπουλ Βασιλόπουλ Γεωργόπουλ Νικολόπουλ Πετρόπουλ",
        consonants="βγδκλμνπρτφχ",
        vowels="αειο",
        endings={"female": "νία", "male": "νος", "family": "τόπουλ"},
    ),
    "Latin": Script(
        female="Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel "
        "Jane Jennifer Jessica Julia Laura Linda Lucía Maria Marie Mary María Olivia Patricia Sarah Sophie Susan",
        male="Ahmed Andreas Antonio Carlos Charles Daniel David François George Hans Henry Jacques James Javier "
        "John Joseph José Juan Klaus Louis Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William",
        family="Baker Becker Carter Dubois Fischer Foster Lambert Molina Moreau Morgan Navarro Ortega Turner Wagner",
        consonants="bdfgklmnprstv",
        vowels="aeiou",
        endings={"female": "na", "male": "rus", "family": "son"},
    ),
}
ROLES = ("female", "male", "family")

# Regular expressions for honorifics, by gender.
_TITLES = {
    "female": r"Mrs\.?|Ms\.?|Miss|Frau|Madame|Mme\.?|Señora|Sra\.|[Гг]оспожа|[Κκ]υρία",
    "male": r"Mr\.?|Sir|Herr|Monsieur|Señor|Sr\.|[Гг]осподин|[Κκ]ύριος",
    "neutral": r"Dr\.?|Prof\.",
}
_TITLE = "|".join(_TITLES.values())
_PART = r"\p{Lu}\p{Ll}{1,30}+(?:\p{Lu}\p{Ll}{1,30}+)?"
_NAME = rf"{_PART}(?:-{_PART})?"

# Matches the gender-specific suffix of a Russian or Greek family name.
GENDER_ENDING = r"(?iu)(?<=ов|ев|ин)а\z|(?:ος|ου|ης|η|ας|α)\z"
# Number of attempts that sample from the name lists before falling back to synthetic names.
_LISTED_ATTEMPTS = 3


def given_names(gender: str) -> list[str]:
    return [
        name for script in SCRIPTS.values() for name in getattr(script, gender).split()
    ]


def extract_person_names(text: Column) -> Column:
    """Return the distinct person names that start with a title or a known given name, one per line."""
    known_names = "|".join(given_names("female") + given_names("male"))
    titled_name = f"(?:(?:{_TITLE}) )++{_NAME}(?: {_NAME})?"
    full_name = f"(?:(?:{known_names}) ){{1,3}}{_NAME}"
    pattern = rf"(?<!\p{{LC}})(?=\p{{LC}}++\.? \p{{Lu}})(?:{titled_name}|{full_name})"
    return F.array_join(
        F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 0)), "\n"
    )


def names_pattern(persons: Column) -> Column:
    """Build a regex matching any individual name part in `persons`, as written or uppercased; null if none."""
    without_titles = F.regexp_replace(persons, rf"(?m)^(?:(?:{_TITLE}) )+", "")
    parts = F.array_join(
        F.array_distinct(F.regexp_extract_all(without_titles, F.lit(r"\p{L}+"), 0)), "|"
    )
    return F.when(
        persons != "", F.format_string(r"(?:%s|%s)(?!\p{LC})", parts, F.upper(parts))
    )


def infer_name_role(name: Column, persons: Column) -> Column:
    """Classify a name as one of `ROLES`. An unlisted given name takes the gender of the preceding title."""

    def has_gender(gender: str) -> Column:
        titled = F.regexp_extract_all(
            persons,
            F.lit(rf"(?m)^(?:{_TITLES[gender]}) (?:(?:{_TITLE}) )*+({_PART}) "),
            1,
        )
        known_names = _array_literal(
            [given_name.upper() for given_name in given_names(gender)]
        )
        return F.array_contains(
            F.concat(known_names, F.transform(titled, lambda x: F.upper(x))),
            F.upper(name),
        )

    return (
        F.when(has_gender("female"), "female")
        .when(has_gender("male"), "male")
        .otherwise("family")
    )


def made_up_name(role: str, name: Column, digest: Column, attempt: Column) -> Column:
    """Generate a lowercase name of the same role and script. Length grows with `attempt`, so names never run out."""

    def choose(choices: Sequence[str], *salts: Column) -> Column:
        return _array_literal(choices)[
            F.pmod(F.xxhash64(digest, *salts), F.lit(len(choices)))
        ]

    def generate_name(script: Script) -> Column:
        indices = F.sequence(F.lit(1), F.shiftright(attempt, 2) + 2)
        syllables = F.transform(
            indices,
            lambda i: F.concat(choose(script.consonants, i), choose(script.vowels, -i)),
        )
        synthetic = F.concat(F.array_join(syllables, ""), F.lit(script.endings[role]))
        return F.when(
            attempt < _LISTED_ATTEMPTS, choose(getattr(script, role).lower().split())
        ).otherwise(synthetic)

    script_cases = [
        F.when(name.rlike(rf"\A\p{{Is{script}}}"), generate_name(SCRIPTS[script]))
        for script in ("Cyrillic", "Greek")
    ]
    return F.coalesce(*script_cases, generate_name(SCRIPTS["Latin"]))


def _array_literal(words: Sequence[str]) -> Column:
    """Build an array literal whose values are sent to the JVM in a single call."""
    return F.split(F.lit(" ".join(words)), " ")
