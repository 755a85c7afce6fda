"""Synthetic text data for tests."""

import random

# Null, empty and blank strings, plus whitespace and Unicode characters that byte-level processing could mishandle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    " one  Two ",
    "ÉCOLE école straße İstanbul ΟΔΟΣ",
    "😀 a😀b 𝒳 y\x85z \x00 \x1f",
    "é ́x ﬁ Ａ ▁ a▁ b　 c",
    "日本語のテキスト。句読点、あり",
    "it's <s> </s> <|endoftext|> 3.14, e.g., a...b,,\n\n.x",
]


def generate_words(n: int, seed: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n)]


def generate_prose(
    n_words: int, seed: int, vocabulary: list[str] = generate_words(3000, 0)
) -> str:
    """Generate random text with eight words per sentence."""
    words = random.Random(seed).choices(vocabulary, k=n_words)
    return " ".join(word + "." * (n % 8 == 7) for n, word in enumerate(words))


def generate_random_strings(
    n: int, tokens: list[str], max_tokens: int, seed: int = 0
) -> list[str]:
    """Generate random strings from a small set of tokens, so that duplicates and near-duplicates are common."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(n)
    ]
