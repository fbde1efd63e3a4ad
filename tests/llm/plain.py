"""Reference implementations of the corpus operators, written for clarity rather than speed."""

import itertools
import re
from fractions import Fraction


def split_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def ngrams(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def shingle_set(items, width):
    return frozenset(ngrams(items, width) or ([tuple(items)] if items else []))


def cluster_similar_sets(sets: dict, threshold) -> dict:
    """Map each key to the smallest key in its connected component of the Jaccard similarity graph."""
    components = {key: {key} for key in sets}
    min_similarity = Fraction(str(threshold))
    for (a, set_a), (b, set_b) in itertools.combinations(sets.items(), 2):
        overlap = len(set_a & set_b)
        if (
            overlap
            and components[a] is not components[b]
            and overlap >= min_similarity * (len(set_a) + len(set_b) - overlap)
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {key: min(component) for key, component in components.items()}


def jaccard_components(docs, width, threshold):
    shingles = {
        doc_id: shingle_set(split_words(ascii_lower(text)), width)
        for doc_id, text in docs
    }
    component_ids = cluster_similar_sets(shingles, threshold)
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id, _ in docs
    ]


def remove_repeated_spans(docs, window):
    """Return (doc_id, n_words, n_removed, deduplicated text) for each document."""
    first_doc_ids = {}
    for doc_id, text in docs:
        for ngram in ngrams(split_words(text), window) if doc_id is not None else []:
            first_doc_ids[ngram] = min(first_doc_ids.get(ngram, doc_id), doc_id)
    results = []
    for doc_id, text in docs:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate(ngrams(words, window))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            position for start in starts for position in range(start, start + window)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return results


def remove_similar_lines(docs, width, threshold):
    lines = {
        (doc_id, position): line
        for doc_id, text in docs
        for position, line in enumerate((text or "").split("\n"))
        if split_words(line)
    }
    component_ids = cluster_similar_sets(
        {key: shingle_set(line, width) for key, line in lines.items()}, threshold
    )

    def deduplicate_lines(doc_id, text):
        keyed_lines = [
            ((doc_id, position), line) for position, line in enumerate(text.split("\n"))
        ]
        return "\n".join(
            line for key, line in keyed_lines if component_ids.get(key, key) == key
        )

    return [(doc_id, text and deduplicate_lines(doc_id, text)) for doc_id, text in docs]


def compute_contamination(docs, items, window):
    """Return (doc_id, n_words, matched word positions, matched item IDs) for each document."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    item_ids_by_ngram = {}
    for item_id, text in items:
        for ngram in shingle_set(split_words(ascii_lower(text), pattern), window):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    results = []
    for doc_id, text in docs:
        words = split_words(ascii_lower(text), pattern)
        hit_positions = set()
        matched_ids = set()
        for width in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(ngrams(words, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (doc_id, len(words), sorted(hit_positions), sorted(matched_ids - {None}))
        )
    return results
