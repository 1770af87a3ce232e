"""Training examples for the PII tagger, sampled from a labelled table or synthesized when none is available."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from seriescast.llm.spans import Span
from seriescast.llm.tagger import Example

# Template placeholders: 9 is a digit, O an octet (0-255), X a hex digit, W a word and T a domain suffix.
PII_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.99@W9.W.T",
        "W99@W.W.T",
        "W_W@W-W.T",
        "W+W@W.T",
        "W[at]W.T",
        "W(at)W(dot)T",
    ),
    "ip": ("O.O.O.O", "O.O.O.O", "O.O.O.O", "XXXX:XXX:XXXX:XX:XXXX:XXXX:XXX:XXXX"),
    "card": (
        "9" * 16,
        "9" * 16,
        "9" * 15,
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
    ),
    "phone": (
        *(
            "+9 (999) 999-9999",
            "+99 999 9999999",
            "+99 9 99 99 99 99",
            "(999) 999-9999",
            "999-999-9999",
        ),
        *("999.999.9999", "999 9999 9999", "999 999 9999"),
    ),
}

# Hard negatives that resemble PII: counts, dates, times, versions, prices, URLs and checksums.
HARD_NEGATIVE_TEMPLATES = (
    *(
        "9",
        "99",
        "999",
        "9999",
        "99999",
        "9999999",
        "9,999,999",
        "(9999)",
        "+99",
        "9999-9999",
        "999-999",
    ),
    *(
        "9999-99-99",
        "99.99.9999",
        "99/99/9999",
        "99:99",
        "9999-99-99 99:99:99",
        "9.9",
        "9.99.9",
        "$999.99",
        "99%",
    ),
    *(
        "@W",
        "W.T",
        "www.W.T/W",
        "W.W(W)",
        "W_W",
        "W-W 9.9",
        "X" * 8,
        "X" * 32,
        f'W = "{"X" * 40}"',
    ),
)

# Hard negatives for card numbers: ISBNs, timestamps and order numbers, with or without an identifying prefix.
LONG_NUMBER_TEMPLATES = (
    *(
        "9" * 10,
        "9" * 12,
        "9" * 13,
        "9" * 13,
        "999-9-999-99999-9",
        "999-9-99-999999-9",
        "ISBN 999-9999999999",
    ),
    *(
        "ISBN " + "9" * 13,
        "W=" + "9" * 13,
        "#" + "9" * 14,
        "#" + "9" * 16,
        "order " + "9" * 14,
        "no. " + "9" * 15,
    ),
)

_DOMAIN_SUFFIXES = ("com", "org", "net", "de", "fr", "es", "co.uk", "io")
_CONTEXT_CHARS = 60


def sample_labelled_examples(
    labelled_docs: DataFrame, max_examples: int = 20_000
) -> list[Example]:
    """Hash-sample up to ``max_examples`` rows of short ``text`` and its ``spans``. Null spans are treated as empty."""
    rows = labelled_docs.filter(F.col("text").isNotNull()).select("text", "spans")
    sample = _collect_bottom_k_sample(
        rows.withColumn("draw", F.xxhash64("text", "spans")), max_examples
    )
    return [
        Example(
            row.text,
            [Span(span.kind, span.start, span.end) for span in row.spans or []],
        )
        for row in sample
    ]


def generate_examples(
    docs: DataFrame, n_examples: int = 12_000, seed: int = 0
) -> list[Example]:
    """Generate examples by inserting randomly filled templates into snippets from up to ``n_examples`` sampled texts.

    This exposes the tagger to the corpus's own languages and noise as context, without using real PII as labels.
    Words containing a digit or an ``@`` are removed from the context because they may be unlabelled PII.
    """
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", F.octet_length("text"))
    start = (
        F.pmod(doc_hash, F.greatest(F.length("text") - _CONTEXT_CHARS, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    snippets = docs.select(
        doc_hash.alias("draw"), F.substring("text", start, _CONTEXT_CHARS).alias("text")
    )
    contexts = [
        re.sub(r"\S*[0-9@]\S*", "", row.text or "")
        for row in _collect_bottom_k_sample(snippets, n_examples)
    ] or [""]
    rng = random.Random(seed)
    return [
        _generate_example(contexts[i % len(contexts)], rng) for i in range(n_examples)
    ]


def _collect_bottom_k_sample(df: DataFrame, k: int) -> list[Row]:
    """Collect the ``k`` rows with the smallest 64-bit hash in ``draw``.

    Rows unlikely to qualify are filtered out first; otherwise every task would send its own ``k`` rows.
    """
    fraction = (2 * k + 100) / max(df.count(), 1)
    return (
        df.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction)
        .orderBy("draw", "text")
        .limit(k)
        .collect()
    )


def _generate_example(context: str, rng: random.Random) -> Example:
    words = context.split(" ")
    insert_idx = rng.randrange(len(words) + 1)
    punctuation = rng.choice("!?;:)*&#|") * rng.randint(1, 3)
    prefix, suffix = rng.choice(
        [("", "")] * 8
        + [("", "."), ("", ","), *[("", punctuation)] * 2, ("<", ">"), ('"', '"')]
    )
    text = " ".join([*words[:insert_idx], prefix])
    spans = []
    kind = rng.choice(list(PII_TEMPLATES)) if rng.random() < 0.55 else None
    templates = (
        PII_TEMPLATES[kind]
        if kind
        else rng.choice(
            [HARD_NEGATIVE_TEMPLATES, HARD_NEGATIVE_TEMPLATES, LONG_NUMBER_TEMPLATES]
        )
    )
    for separator in ["", " "][: rng.choice([1] * 7 + [2])]:
        value = _fill_template(
            rng.choice(templates), re.findall("[a-z]+", context), rng
        )
        text += separator + value
        spans += [Span(kind, len(text) - len(value), len(text))] if kind else []
    text += " ".join([suffix, *words[insert_idx:]])
    return Example(
        text.upper() if text.isascii() and rng.random() < 0.05 else text, spans
    )


def _fill_template(shape: str, words: list[str], rng: random.Random) -> str:
    def fill_placeholder(char: str) -> str:
        match char:
            case "9":
                return rng.choice(string.digits)
            case "O":
                return str(rng.randrange(256))
            case "X":
                return rng.choice("0123456789abcdef")
            case "T":
                return rng.choice(_DOMAIN_SUFFIXES)
            case "W" if words and rng.random() < 0.5:
                return rng.choice(words)
            case "W":
                return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        return char

    return "".join(map(fill_placeholder, shape))
