"""Reference character-level Kneser-Ney models using the standard recursive definition."""

import math
import re
from collections import Counter, defaultdict
from functools import cache

BEGIN, END, N_SYMBOLS = "<s>", "</s>", 0x110001


def estimate_discounts(count_of_counts, modified):
    n1, n2 = count_of_counts[1], count_of_counts[2]
    base_discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    for count in (1, 2, 3):
        ratio = (
            count_of_counts[count + 1] / count_of_counts[count]
            if count_of_counts[count]
            else 0
        )
        estimate = count - (count + 1) * base_discount * ratio
        yield (
            (estimate if 0 < estimate < count else count / 2)
            if modified
            else base_discount
        )


def extract_ngrams(text, spec):
    normalized = re.sub(" +", " ", "".join(map(spec.fold, text or ""))).lstrip(" ")
    symbols = [BEGIN] * (spec.order - 1) + [*normalized, END]
    return [tuple(symbols[i : i + spec.order]) for i in range(len(normalized) + 1)]


def compute_length_tolerance(text, spec):
    return math.sqrt(max(400 / len(extract_ngrams(text, spec)), 1))


def train_reference_model(train_texts, spec):
    """Train a model and return a function that computes cross-entropy in bits per character."""
    counts_by_order = [
        Counter(ngram for text in train_texts for ngram in extract_ngrams(text, spec))
    ]
    while len(counts_by_order) < spec.order:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))
    discounts_by_order = [
        [0, *estimate_discounts(Counter(counts.values()), spec.modified)]
        for counts in counts_by_order
    ]
    counts_by_context = defaultdict(list)
    for counts in counts_by_order:
        for ngram, n in counts.items():
            counts_by_context[ngram[:-1]].append(n)

    @cache
    def probability(ngram):
        if not ngram:
            return 1 / N_SYMBOLS
        backoff_prob = probability(ngram[1:])
        context_counts = counts_by_context[ngram[:-1]]
        discounts = discounts_by_order[len(ngram) - 1]
        n, backoff_mass = counts_by_order[len(ngram) - 1][ngram], sum(
            discounts[min(n, 3)] for n in context_counts
        )
        return (
            (n - discounts[min(n, 3)] + backoff_mass * backoff_prob)
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    def cross_entropy(text):
        ngrams = extract_ngrams(text, spec)
        return -sum(math.log2(probability(ngram)) for ngram in ngrams) / len(ngrams)

    return cross_entropy
