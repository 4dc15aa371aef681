"""Small test corpora. All texts are synthetic."""

import random
import re
import string

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "before block chunk copies copy count digest document draw fingerprint ids keep_id kept label n_bytes prefix room"
    " row score shared size sources start stratum total version"
).split()

_SYLLABLES = {
    "aa": "the an er on ing st re ha ly wh".split(),
    "bb": "sch ein ung keit ver ü ö tz ach pf".split(),
    "cc": "ción ado que ñ rr ll os í ja mente".split(),
}
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, lang="aa"):
    """Generate random pseudo-words separated by spaces, punctuation and line breaks."""
    rng = random.Random(seed)
    separators = [" "] * 16 + [", ", ". ", ". ", ".\n"]
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip().capitalize()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "two WORDS",
    "Two words",
    "12 345 ... !!!",
    "Éa ÉA éa İstanbul ΟΔΟΣ K J̌ é ́x a≮",
    "éa ÉA éa İstanbul ΟΔΟΣ K J̌ é ́x a≮",
    "no break spaces\x1fand\x85more\x00nul",
    "It's DON'T dogs' 'll x'. <|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b",
    "漢字だけの文章。次の文！😀😀 👩‍👩‍👧",
    "x" * 3000,
    "run on " * 3000,
    generate_text(1, 12_000),
]


def make_document_rows(texts, first_id=0):
    langs = ["aa", None, "aa"]
    sources = ["web", "books", None, "Web", "web"]
    return [
        (
            first_id + n,
            text,
            langs[n % 3],
            sources[n % 5],
            None if n % 4 == 0 else len(text or ""),
        )
        for n, text in enumerate(texts)
    ]


EDGE_CASE_ROWS = make_document_rows(
    [*EDGE_CASE_TEXTS, *(generate_text(n % 30, 20 + 9 * (n % 30)) for n in range(40))],
    first_id=-3,
)
# Includes a duplicate row, an id reused for a different text, and rows with null ids.
INVALID_ID_ROWS = [
    *EDGE_CASE_ROWS[:8],
    EDGE_CASE_ROWS[3],
    (1, "zebra crossing", "aa", "web", 14),
    (None, "nameless", "aa", "web", 8),
]
INVALID_ID_ROWS.append((None,) * 5)


def table(spark, rows, schema=SCHEMA, partitions=3):
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = spark.createDataFrame(rows, schema)
    extra_columns = (
        f"'extra' AS `{name}`"
        for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
        if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns).repartition(partitions)
