"""Stretches of text that repeat one phrase over and over, and the text without the repeats.

A run is a maximal stretch of words with a smallest period.  Runs are found by
their Lyndon roots: every run holds a Lyndon word of its period's length that is
the longest one from its place on, under one order of the words or under the
reverse order.  Both Lyndon arrays come from the first phase of Baier's suffix
sorter, which groups places by growing Lyndon prefixes and needs no suffix
array; longest common extensions then widen each root to its run.

A word of a run that repeats four times occurs four times close by.  So texts
are first cut at words that are too rare for any run, again and again, which
leaves next to nothing of ordinary prose to be sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in texts that are cut at the same time; a longer text is handled alone.
WORDS_AT_ONCE = 500_000
FOUND = "doc_id BIGINT, n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, text STRING"


def lyndon_array(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word from each place on; ``letters`` are numbers from 0 up.

    Places start in groups by their letter.  From the highest group down, each
    place adds its group's word to the nearest place on its left that still
    waits in a lower group.  Places that received equally much form a new group
    just above their old one.
    """
    n = len(letters)
    group = list(letters)
    members: list[list[int]] = [[] for _ in range(max(letters, default=-1) + 1)]
    for i, g in enumerate(group):
        members[g].append(i)
    size = [1] * len(members)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    waits = [True] * n
    left = list(range(-1, n - 1))
    lengths = [0] * n
    top = len(members) - 1
    while top >= 0:
        own = [i for i in members[top] if group[i] == top]
        for i in own:
            waits[i] = False
            lengths[i] = size[top]
        received: dict[int, int] = {}
        for i in own:
            j = left[i]
            while j >= 0 and not waits[j]:
                j = left[j]
            k = i
            while k != j and left[k] != j:
                left[k], k = j, left[k]
            if j >= 0:
                received[j] = received.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in received.items():
            moved.setdefault((-times, group[j]), []).append(j)
        for (times, old), places in sorted(moved.items()):
            new = len(members)
            members.append(places)
            size.append(size[old] - times * size[top])
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for j in places:
                group[j] = new
        top = below[top]
    return lengths


def _extension(words, a: int, b: int) -> int:
    """How many words agree from places ``a`` and ``b`` on, ``a`` before ``b``."""
    agreed, step = 0, 32
    while True:
        later = words[b + agreed:b + agreed + step]
        differ = (words[a + agreed:a + agreed + len(later)] != later).nonzero()[0]
        if len(differ):
            return agreed + int(differ[0])
        agreed += len(later)
        if len(later) < step:
            return agreed
        step *= 4


def word_runs(words, shortest: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """Sorted (start, length, period) of the runs of at least ``shortest`` words and ``times`` periods.

    ``words`` is an array of numbers, equal for equal words; ``times`` is at least 3.
    """
    import numpy as np

    _, letters = np.unique(words, return_inverse=True)
    back, n = words[::-1], len(words)
    found: dict[tuple[int, int, int], None] = {}
    for order in (letters, letters.max(initial=0) - letters):
        lengths = np.array(lyndon_array(order.tolist()), np.int64)
        at = np.arange(n)
        # The root of a run of three or more periods is followed by itself, with the same Lyndon length.
        at = at[at + lengths < n]
        at = at[lengths[at + lengths[at]] == lengths[at]]
        reached: dict[int, int] = {}
        for i, period in zip(at.tolist(), lengths[at].tolist()):
            if i + 2 * period <= reached.get(period, 0):
                continue
            end = i + period + _extension(words, i, i + period)
            start = i - _extension(back, n - i - period, n - i)
            if end - start >= 2 * period:
                reached[period] = end
                if end - start >= max(shortest, times * period):
                    found[start, end - start, period] = None
    return sorted(found)


def dense_stretches(words, text, shortest: int, times: int):
    """First and last + 1 place of every stretch in which all words occur ``times`` times and none is of another text.

    Any run of that many periods lies within one stretch.  ``words`` and
    ``text`` hold a number per word.
    """
    import numpy as np

    place, part = np.arange(len(words)), np.asarray(text, np.int64)
    kinds = int(words.max(initial=0)) + 1
    while len(place):
        _, key, counts = np.unique(part * kinds + words[place], return_inverse=True, return_counts=True)
        stay = counts[key] >= times
        before = len(place)
        place, part = place[stay], part[stay]
        fresh = np.ones(len(place), bool)
        fresh[1:] = (np.diff(place) != 1) | (np.diff(part) != 0)
        part = np.cumsum(fresh) - 1
        stay = np.bincount(part)[part] >= shortest if len(part) else part > 0
        place, part = place[stay], part[stay]
        if len(place) == before:
            break
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    return list(zip(place[starts].tolist(), (place[np.append(starts[1:], len(place)) - 1] + 1).tolist())) if len(place) else []


def _texts_at_once(column):
    """Lists of texts as words (bytes between white space) with about WORDS_AT_ONCE words."""
    texts, held = [], 0
    for text in column:
        texts.append((text.as_py() or "").encode("utf-8", "replace").split())
        held += len(texts[-1])
        if held >= WORDS_AT_ONCE:
            yield texts
            texts, held = [], 0
    if texts:
        yield texts


def collapse_runs(documents: DataFrame, shortest: int = 6, times: int = 4) -> DataFrame:
    """Find the runs of every document (doc_id, text) and cut each down to its first period.

    Words stand between ASCII white space and are compared as they are.
    Returns doc_id, n_words, runs (start and length in words, period; by start,
    then period) and text, the remaining words with single spaces.  A null or
    empty text has no words and no runs, and an empty table gives no rows.
    """
    if times < 3:
        raise ValueError("times must be at least 3")

    def collapse(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            row = 0
            for texts in _texts_at_once(batch.column(1)):
                number: dict[bytes, int] = {}
                words = np.array([number.setdefault(w, len(number)) for t in texts for w in t], np.int64)
                sizes = np.array([len(t) for t in texts], np.int64)
                first = np.cumsum(sizes) - sizes
                text = np.repeat(np.arange(len(texts)), sizes)
                runs: list[list[dict]] = [[] for _ in texts]
                keep = np.ones(len(words), bool)
                for a, b in dense_stretches(words, text, shortest, times):
                    for start, length, period in word_runs(words[a:b], shortest, times):
                        keep[a + start + period:a + start + length] = False
                        runs[text[a]].append({"start": a + start - int(first[text[a]]), "length": length, "period": period})
                for i in np.flatnonzero([bool(r) for r in runs]):
                    texts[i] = [w for w, stays in zip(texts[i], keep[first[i]:first[i] + sizes[i]]) if stays]
                yield pa.record_batch(
                    [
                        batch.column(0).slice(row, len(texts)), pa.array(sizes),
                        pa.array(runs, pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))),
                        pa.array([b" ".join(t).decode("utf-8") for t in texts], pa.string()),
                    ],
                    names=["doc_id", "n_words", "runs", "text"],
                )
                row += len(texts)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, FOUND)


def run_report(documents: DataFrame) -> DataFrame:
    """The longest run of every document and checksums of all its runs and of what is left of its text.

    Of runs of equal length the first counts, then the one with the smaller
    period; exponent_milli is how often it repeats, in thousandths.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    found = collapse_runs(documents).withColumn("_longest", longest)
    length, period = -F.col("_longest.size"), F.col("_longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start").alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
