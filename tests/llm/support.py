"""Synthetic test data and single-machine reference implementations of the corpus operators."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aislewise.llm.corpus import SCHEMAS
from aislewise.llm.tokenizing import resolve_tokenizer_path
from aislewise.sources.tables import create_local_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ro mi ka su ne ho yu ri wa".split(),
    "bb": "sch ung ße ör ück ein lich zw pf äu".split(),
    "cc": "да но ве ки ро ст ль жи пу чё".split(),
}
# Synthetic edge cases: unusual whitespace, combining marks, special tokens, a very long word and a
# very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "12345 ... !!!",
    "It's  É́tÉ, no way\n\n\nİSTANBUL ΟΔΟΣ 😀😀 \x00 x   y\x1c z ",
    "a<|endoftext|>b <|startoftext|>. c",
    "x" * 70_000,
    " ".join(f"w{n % 9973}." for n in range(120_000)),
]
# Column names the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = "row set set_id doc root group score shard slot piece ids label leaks language part size"


def generate_text(seed, n_words, lang="aa"):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark, texts, ids=None):
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )


def add_conflicting_columns(df):
    extra_columns = [
        name for name in CONFLICTING_COLUMNS.split() if name not in df.columns
    ]
    return df.withColumns({name: F.lit("extra") for name in extra_columns})


def make_edge_case_rows():
    """Return IDs and texts for the edge cases, plus a duplicate row, a duplicate ID and a null ID."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (20, "other"),
        (None, "no id"),
    ]
    return [doc_id for doc_id, _ in rows], [text for _, text in rows]


def make_edge_case_documents(spark):
    ids, texts = make_edge_case_rows()
    return documents(spark, texts, ids)


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def crc_of(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def reference_shingles(text, shingle_size):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def reference_duplicate_clusters(texts, shingle_size, threshold_percent):
    """Return `(doc_id, n_shingles, component_id, n_links)` rows using all-pairs Jaccard similarity."""
    shingle_sets = [reference_shingles(text, shingle_size) for text in texts]
    component_ids = np.arange(len(shingle_sets))
    n_links = [0] * len(shingle_sets)
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        n_shared = len(left_set & right_set)
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(left_set) + len(right_set) - n_shared
        ):
            n_links[left_id] += 1
            n_links[right_id] += 1
            low, high = sorted(component_ids[[left_id, right_id]])
            component_ids[component_ids == high] = low
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            component_ids.tolist(),
            n_links,
        )
    )


def conversations(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, SCHEMAS["conversations"])
    )


def reference_dialogues(rows):
    """Map each conversation ID to its `(role, text)` pairs in turn order."""
    normalized = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    normalized.sort(key=lambda row: [(value is not None, value) for value in row])
    return {
        conv_id: [row[2:] for row in group]
        for conv_id, group in groupby(normalized, itemgetter(0))
    }


def reference_trie(dialogues):
    """Return the expected prefix trie rows by listing the conversations that share each prefix."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(dialogues.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    n_leaves, saved_chars = Counter(), Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            n_leaves[prefix[:depth]] += not n_children[prefix]
            saved_chars[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )

    def build_row(prefix, ids):
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(dialogues[conv_id]) == len(prefix)
        )
        counts = len(ids), n_children[prefix], n_leaves[prefix], saved_chars[prefix]
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        return (
            ids[0],
            len(prefix),
            parent_id,
            *counts,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(build_row(prefix, ids) for prefix, ids in ids_by_prefix.items())
