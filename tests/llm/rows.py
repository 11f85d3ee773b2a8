"""Small invented documents, odd ones included, and a helper to make tables of them."""

import random

PHRASE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"


def prose(seed: int, n: int, stock: int = 400) -> str:
    """`n` invented words in sentences and lines."""
    rnd = random.Random(seed)
    made = ["".join(rnd.choice(["ba", "ko", "ri", "té", "mun", "sel", "ña"]) for _ in range(rnd.randint(1, 4))) for _ in range(stock)]
    words = [rnd.choice(made) for _ in range(n)]
    return "".join(w + rnd.choice([" ", " ", " ", " ", ", ", ". ", ".\n"]) for w in words)


ODD_TEXTS = [
    None, "", " \n\t ", "one", "a b c", "x" * 5000, "word " * 3000, "Don't. WE'RE, i'd .. a.. b .", "ΑΣ. ΑΣ b İx ́a",
    "line one\nline one\n\nline one\r\n", "a b c d", "<|endoftext|> q <|ENDOFTEXT|>, z", "tab\tsep\x0bvt\x0cff",
    "### $$$ 100% & | < >", "é́ ﬁ 12.5, 3.", f"Intro. {PHRASE.upper()} -- outro", f"{PHRASE}",
]


def documents(spark, texts, extra=True):
    """A documents table; with `extra`, columns whose names operators may use inside."""
    rows = [(i, t, "en", f"src{i % 3}" if i % 5 else None, None if t is None else len(t), "own", i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string, shard int")
    return df if extra else df.drop("score", "shard")


def write_tables(folder, **tables):
    """Write each table as a Parquet dataset named for it; returns the folder."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
