"""Small test corpora. All prose is synthetic, generated from syllables."""

import os
import random
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillworks.llm.tokenizing import DEFAULT_TOKENIZER
from tillworks.operators.frames import create_literal_df

COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly wh".split(),
    "fr": "eau ou é è que oi aux ment ç elle ier ai".split(),
    "de": "sch ung ü ä ein ge ver keit pf ß cht ber".split(),
    "el": "κα το λο γι να με ος ει πρ ση".split(),
}

# Names the operators use for output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key block symbol name position length head identity kept keep_id group_size digest tokens host component_id "
    "n_tokens score lang_pred held_out document leaf domain epoch place budget start end spans decoded packed_ids "
    "precedence count shard vector dimensions rank _piece _block odd.name"
).split()


def generate_text(rng: random.Random, words: int, lang: str = "en") -> str:
    def generate_word() -> str:
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        return rng.choice([word] * 8 + [word.capitalize(), f"{word},", f"{word}.\n"])

    return " ".join(generate_word() for _ in range(words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with randomly chosen words deleted or replaced by one or two new words."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = [
            generate_text(rng, 1) for _ in range(rng.randint(len(words) == 1, 2))
        ]
    return " ".join(words)


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "src0",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text) if text else None,
    }


EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " ",
    " \t\r\n",
    "a",
    "A",
    "two words",
    "Two\twords ",
    "two  words",
    "1234 5678 !!",
    "it's <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
    "é É J̌ ΟΔΟΣ İ ß ́",
    "no break em\x85next\x1cfield\x00zero",
    "語" * 120,
    "😀" * 1100,
    "x" + "😀" * 40,
    "a" * 3000,
    "a" * 49,
    "a" * 50,
    "ab" * 700,
    "ho " * 400,
    "thing" * 900,
]


def generate_edge_case_documents() -> list[dict]:
    """Generate edge-case documents with sparse, shuffled ids.

    Includes exact and near duplicates, a passage shared by a third of the rows, a very long text and unusual strings.
    """
    rng = random.Random(5)
    passage, base_text = generate_text(rng, 70), generate_text(rng, 200)
    labelled = [
        (generate_text(rng, rng.randint(1, 250), lang), lang)
        for lang in [*SYLLABLES] * 15
    ]
    labelled += [
        (apply_random_edits(rng, text, rng.randint(0, 3)), lang)
        for text, lang in labelled[:30]
    ]
    texts = [
        f"{generate_text(rng, i % 31)} {passage} {generate_text(rng, i % 10)}"
        for i in range(80)
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 7)) for _ in range(40)]
    for _ in range(12):
        texts.append(base_text := apply_random_edits(rng, base_text, 2))
    long_text = generate_text(rng, 25_000)
    labelled += [
        (text, "en")
        for text in [*texts, long_text, long_text[:-9], long_text[40_000:41_000]]
    ]
    labelled += [(text, None) for text in EDGE_CASE_TEXTS]
    ids = [*rng.sample(range(-50, 5000), len(labelled) - 2), 2**62, -(2**62)]
    rng.shuffle(ids)
    sources = rng.choices(
        ["src0", "src1", "src10", "src16", None], [4, 2, 2, 2, 1], k=len(ids)
    )
    return [
        document(doc_id, *example, source)
        for doc_id, example, source in zip(ids, labelled, sources, strict=True)
    ]


def create_docs_df(spark, documents: list[dict]) -> DataFrame:
    return create_literal_df(spark, documents, COLUMNS).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def library_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
