"""Small test corpora. All texts, languages and addresses are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": "sk ald fjo rn vik ul hed mar stav ei grim ny tor bjo kel sund".split(),
    "south": "la mi ra co ña be llo ti sa ró pe du que na zo vi".split(),
    "east": "ка но ви ша те лу ми ро да зе по чи ну ге сы бо".split(),
}
# Column names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = "key KEY_ flips copies copy bucket group rank count size rows length words x draw slice a.b".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "İstanbul STRASSE ẞ \U0001f600 a b c\x00d\x0be\x0cf\x1cg\x85h",
]


def generate_text(
    seed, num_words: int = 60, lang: str = "north", words_per_line: int = 30
) -> str:
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line]).capitalize() + "."
        for i in range(0, num_words, words_per_line)
    )


def split_words(text: str | None) -> list[str]:
    return regex.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return regex.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "north",
    source: str | None = "a",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text or ""),
    }


def make_documents(texts: list[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_corpus_df(rows: list[dict], partitions: int = 3) -> DataFrame:
    """Build a repartitioned DataFrame with extra columns whose names collide with the operators' temporary columns."""
    docs = SparkSession.active().createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS))
    return docs.repartition(partitions).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def write_corpus(output_dir, rows: list[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS), output_dir / "documents.parquet"
    )
    return str(output_dir)


def fetch_sql_rows(sql: str, **tables: pa.Table) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return sorted(connection.sql(sql).fetchall())
