"""Small test corpora. All texts are synthetic, generated from random syllables."""

import random
import re

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "document",
        "doc_key",
        "size",
        "rank",
        "count",
        "digest",
        "first",
        "node",
        "root",
        "words",
        "length",
        "kept",
    ),
    *(
        "shard",
        "slot",
        "key_range",
        "row_key",
        "epoch",
        "position",
        "spans",
        "draw",
        "line",
        "score",
        "fingerprint",
    ),
    *(
        "piece",
        "start",
        "n_words",
        "exact_lines",
        "text_hash",
        "target",
        "base",
        "has.dot",
    ),
)

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or nt ea ti st ing".split(),
    "de": "sch ung ein ich keit ver ber ach tz pf zu ge be au ie ä ö ü ß".split(),
    "ru": "ст но то на ен ов ни ра во ко ро по пр ер ос ли ет ка".split(),
}
_COMMON_WORDS = {
    "en": "the of and to a in is that it for was on".split(),
    "de": "der die und in den von zu das mit sich des auf".split(),
    "ru": "и в не на я что он с как а то все".split(),
}


def generate_prose(seed, n_words, lang="en"):
    """Generate a single line of sentences in which about 30% of the words are stop words of the language."""
    rng, words = random.Random(f"{seed} {lang}"), []
    for i in range(n_words):
        if rng.random() < 0.3:
            word = rng.choices(
                _COMMON_WORDS[lang], [1 / rank for rank in range(1, 13)]
            )[0]
        else:
            word = "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        words.append({0: word.capitalize(), 11: word + "."}.get(i % 12, word))
    return " ".join(words)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def document(doc_id, text, lang="en", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text) if text else None,
    }


def make_documents(texts, start_id=0):
    return [document(doc_id, text) for doc_id, text in enumerate(texts, start_id)]


def make_edge_case_documents(long_doc_words=30_000):
    """Return documents covering nulls in every column, empty and very long texts, duplicate rows/ids and extreme ids."""
    return [
        document(9001, None),
        document(9002, ""),
        document(9003, " \t\r\n\x0b\x0c\n"),
        document(9004, "one"),
        document(9005, "naïve café 𝄞 漢字\x00 é İ next\x1fword\x85end"),
        document(9006, generate_prose("long", long_doc_words)),
        document(9007, generate_prose("unlabelled", 80), lang=None, source=None),
        *[document(9008, generate_prose("repeated", 90))] * 3,
        document(9009, generate_prose("tie", 70)),
        document(9009, generate_prose("other tie", 75)),
        document(None, generate_prose("no id", 85)),
        document(None, None, None, None),
        document(-(2**63), generate_prose("lowest", 60)),
        document(2**63 - 2, generate_prose("highest", 60)),
    ]


def make_documents_table(rows):
    """Build an Arrow table from the rows, with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(
            name, pa.array([f"extra {name}"] * len(rows), pa.string())
        )
    return table


def make_documents_df(spark, rows):
    return (
        spark.createDataFrame(make_documents_table(rows or [document(0, "")]))
        .filter(str(bool(rows)))
        .repartition(3)
    )


def has_extras(row):
    return all(row[name] == f"extra {name}" for name in CONFLICTING_COLUMNS)
