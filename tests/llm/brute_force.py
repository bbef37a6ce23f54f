"""Brute-force reference implementations of the corpus operators, plus third-party tokenizers."""

import base64
import math
import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from wakeline.llm.word_cache import SPLIT_PATTERN


def dedup_words_by_brute_force(rows, window):
    tokenized = [
        (math.inf if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, words in sorted(tokenized):
        for i in range(len(words) - window + 1):
            first_seen.setdefault(tuple(words[i : i + window]), sort_key)
    for (doc_id, _), (sort_key, words) in zip(rows, tokenized):
        dup_mask = np.zeros(len(words), bool)
        for i in range(len(words) - window + 1):
            dup_mask[i : i + window] |= (
                first_seen[tuple(words[i : i + window])] < sort_key
            )
        yield doc_id, len(words), dup_mask.sum(), tuple(
            w for w, is_dup in zip(words, dup_mask) if not is_dup
        )


def dedup_bytes_by_brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        dup_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                dup_mask[i : i + window] = True
        span_count = np.count_nonzero(np.diff(dup_mask.astype(int), prepend=0) == 1)
        yield doc_id, len(text), dup_mask.sum(), span_count, np.frombuffer(
            text, np.uint8
        )[~dup_mask].tobytes()


def find_plaintext_spans(text):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [("assign", assign_pattern, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20)]
    rules.append(("hex", "[0-9a-f]+", 0, 24))
    spans = [
        (kind, *match.span(), 0)
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_component_ids(nodes, edges):
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def best_fit_bin_loads(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def vocabulary_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def load_tiktoken_encoder(name):
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding(name, **options).encode_ordinary


def load_huggingface_encoder(name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_tokens(tokens):
    return np.frombuffer(tokens, "<u4").tolist()
