"""Synthetic test texts and pure Python reference implementations of the operators."""

import random
import re
import string
from collections import Counter
from collections.abc import Mapping
from itertools import combinations

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ke li mo nu ra se ti vo zu an el in or um".split()

# Some of these are intentionally malformed.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "x",
    "12 34 !?",
    "\x00 \x1c\x85\xa0\u2003\u2028 \ufeff",
    "\u2003",
    "İstanbul ǅ ẞ e\u0301 \U0001f36b \U00020000 日本語の文",
    "one\r\ntwo\r\none\r\n\none",
    "a a a a a a a a",
    "it's <|endoftext|> they'll",
    "y" * 70_000,
)


def make_prose(seed: int, num_words: int, syllables=_SYLLABLES) -> str:
    """Generate sentences of random words, with about four sentences per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def make_low_quality_text(seed: int, num_words: int) -> str:
    """Generate prose with one of four quality defects, selected by the seed."""
    clean_words = words(make_prose(seed, num_words))
    noisy_variants = (
        [f"{word}$#%" for word in clean_words],
        [f"{word.upper()}!!!" for word in clean_words],
        [f"{word} |" for word in clean_words],
        [word for word in clean_words[: num_words // 6] for _ in range(6)],
    )
    return " ".join(noisy_variants[seed % 4])


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    """Return the text with random words deleted, duplicated or replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(tokens))
        tokens[i : i + 1] = rng.choice(
            [[], [tokens[i]] * 2, [f"new{rng.randrange(3)}"]]
        )
    return " ".join(tokens)


def lowered(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(tokens: list[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words(lowered(text))
    return set(windows(tokens, min(5, len(tokens)))) if tokens else set()


def components(texts: Mapping[int, str | None], percent: int) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using all-pairs Jaccard similarity."""
    sets, labels = {key: shingles(text) for key, text in texts.items()}, {
        key: key for key in texts
    }
    for a, b in combinations(texts, 2):
        if (
            labels[a] != labels[b]
            and sets[a]
            and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels


def count_repeated_trigram_words(text: str | None) -> int:
    trigrams = windows(words(text), 3)
    counts = Counter(trigrams)
    return len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
