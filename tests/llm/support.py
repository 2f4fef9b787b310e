"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import hashlib
import random
import re
from itertools import combinations

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Null, empty and blank texts, assorted whitespace, and scripts with and without word spacing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "It's  they'll\n\n  WE'VE don't 'S ''s 12345 3.14!!! ",
    "café café ÉCOLE, İstanbul. straße ǅa ΣΟΣ",
    "no break     wide　 \n\u0085 x\x1c\x1f y   z",
    "日本語の文章 \U0001f642\U0001f642 مرحبا \x00 a\x00",
    "<|endoftext|> a<|startoftext|>b #*$%&|<>",
    "a" * 3001 + " " + "ab" * 700 + " " * 2000 + "=" * 1500,
]


def documents(spark, data):
    return make_df(spark, DOCUMENT_SCHEMA, data)


def split_words(text, lower=False):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return [word.encode().lower().decode() for word in words] if lower else words


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def generate_words(count, seed):
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count, seed):
    return " ".join(generate_words(count, seed))


def build_shingles(text, width=5):
    words = split_words(text, lower=True)
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def expected_similarity_groups(data):
    """Return (doc_id, n_shingles, component_id) tuples using all-pairs Jaccard similarity."""
    shingles = {doc_id: build_shingles(text) for doc_id, text in data}
    components = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 4 * overlap >= 3 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_root, max_root = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id, _ in data
    )
