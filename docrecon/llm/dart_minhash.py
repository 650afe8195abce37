"""DartMinHash: sketches of weighted sets whose coordinates agree as often as the sets do.

Darts fall at random over the plane of weight and rank of every element, where elements,
darts and their coordinates follow from hashes alone. A set owns the darts below the
weights of its elements, and each coordinate keeps its dart of lowest rank. Two sets then
share a coordinate with the probability of their weighted Jaccard similarity.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from docrecon.llm.words import mix, ngram_hashes, split_words

SHINGLE_WORDS = 5
FIRST_RANK = 1 / 16


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and the text each belongs to, in order.

    A text of one to four words has one shingle of all its words; one without words has none.
    """
    words = split_words(texts)
    owner, count = words.owner, np.diff(words.first)
    grams = ngram_hashes(words.hashes, SHINGLE_WORDS)
    inside = owner[:len(grams)] == owner[len(owner) - len(grams):]
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    whole = [ngram_hashes(words.hashes[words.first[i]:words.first[i + 1]], count[i])[0] for i in short]
    hashes = np.concatenate([grams[inside], np.array(whole, np.uint64)])
    owner = np.concatenate([owner[:len(grams)][inside], short])
    order = np.argsort(owner, kind="stable")
    return hashes[order], owner[order]


def weighted(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct elements of each set with the number of times they occur: hashes, owners, weights."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return hashes[at], owner[at], np.diff(np.append(at, len(hashes))).astype(float)


@cache
def _poisson(mean: float) -> np.ndarray:
    """Cumulative probabilities of a Poisson number, as far as a double can tell them from 1."""
    n = np.arange(int(mean + 12 * np.sqrt(mean) + 20))
    log_factorial = np.concatenate([[0], np.cumsum(np.log(n[1:]))])
    return np.cumsum(np.exp(n * np.log(mean) - mean - log_factorial))


def _uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)) * 2.0**-53


def sketches(hashes: np.ndarray, owner: np.ndarray, weights: np.ndarray, sets: int, size: int) -> np.ndarray:
    """``size`` coordinates for each of ``sets`` weighted sets; all 0 for an empty set.

    Darts come in bands of growing rank. A set is done when all its coordinates have one,
    since later darts rank higher; so its work follows the size of the set and the sketch.
    """
    out = np.zeros(sets * size, np.uint64)
    # The plane is cut into cells by weight: below 1, then 1 to 2, 2 to 4 and so on.
    cells = np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64) + 1
    element = np.repeat(np.arange(len(hashes)), cells)
    cell = np.arange(len(element)) - np.repeat(np.cumsum(cells) - cells, cells)
    owner, most = owner[element], weights[element]
    seeds = mix(hashes[element] + mix(cell.astype(np.uint64) + np.uint64(1)))
    low, width = np.where(cell > 0, 2.0 ** (cell - 1), 0), np.where(cell > 0, 2.0 ** (cell - 1), 1)
    begin, end, band = 0.0, FIRST_RANK, 0
    while len(seeds):
        draws = mix(seeds + np.uint64((band * 2 + 1) * 0x632BE59BD9B4E019 % 2**64))
        number = np.zeros(len(seeds), np.int64)
        for w in np.unique(width):
            same = width == w
            number[same] = np.searchsorted(_poisson(w * (end - begin)), _uniform(mix(draws[same])))
        source = np.repeat(np.arange(len(seeds)), number)
        nth = np.arange(len(source)) - np.repeat(np.cumsum(number) - number, number)
        darts = mix(draws[source] + mix(nth.astype(np.uint64) + np.uint64(7)))
        hit = low[source] + _uniform(mix(darts + np.uint64(1))) * width[source] < most[source]
        source, darts = source[hit], darts[hit]
        at = owner[source] * size + (darts % np.uint64(size)).astype(np.int64)
        free = out[at] == 0
        at, darts = at[free], darts[free]
        # Of several darts in one place the last assignment stays: the one of lowest rank.
        order = np.argsort(mix(darts + np.uint64(2)))[::-1]
        out[at[order]] = darts[order] | np.uint64(1)
        going = (out.reshape(sets, size) == 0).any(1)[owner]
        seeds, owner, most, low, width = (x[going] for x in (seeds, owner, most, low, width))
        begin, end, band = end, end * 2, band + 1
    return out.reshape(sets, size)


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One key per set and band, from the coordinates of the band and its number."""
    parts = sketch.reshape(len(sketch), bands, -1)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(parts.shape[2]):
        key = mix(key + parts[:, :, i])
    return key


def occurrences(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each shingle with its running number in its text, as one hash; so plain set operations
    on the hashes count repeats. Returns hashes and owners, by owner."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    nth = np.arange(len(hashes)) - np.repeat(first, np.diff(np.append(first, len(hashes))))
    return mix(hashes + nth.astype(np.uint64)), owner
