"""The caller draw plan, computed from queue sizes alone.

Callers draw in roster order. Each caller needs the common share ``T``:

1. from each weighted queue, in mix order, up to that source's quota;
2. while short, from the weighted queue with the most rows left (ties in mix order), as
   many as needed or left, then the next such queue;
3. any shortfall still left, from the shared queue.

How many rows a caller takes from each queue depends only on how many rows each queue
still holds, so the plan is a fold over callers on a vector of a few counts. Consecutive
callers that take the same amounts form a *run*; a run is found by binary search, because
along a run every comparison the draw makes is a linear test in the caller index, so if
the first and last caller of a span draw alike, every caller between them does too. A
plan with two weighted sources has at most a handful of runs however many callers there
are.

With three or more weighted sources the top-up can alternate between queues (eleven
callers from one, one from another, and again), which would make runs as many as callers.
Such a stretch is a *cycle* of runs repeated. What a caller draws depends on how the queues
compare, so a cycle, however long, ends where the fullest queues stand to each other as they did at
an earlier run; the planner remembers that. The linearity argument, applied to the cycle index, then
finds how many times the cycle repeats by binary search, so it costs one run per member whatever
the number of callers. The plan is joined back to the rows by Spark (see ``assignment``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass


def hamilton(total: int, weights: list[float]) -> list[int]:
    """Largest-remainder apportionment of ``total`` seats over ``weights`` (in mix order):
    ``floor(total * w)`` each, then one more seat for the largest fractional parts, ties to
    the earlier source. A total of 0 or less gives zeros."""
    if total <= 0:
        return [0] * len(weights)
    ideal = [total * w for w in weights]
    base = [int(math.floor(x)) for x in ideal]
    spare = total - sum(base)
    order = sorted(range(len(weights)), key=lambda i: (-(ideal[i] - base[i]), i))
    for i in order[: max(0, spare)]:
        base[i] += 1
    return base


@dataclass(frozen=True)
class Draw:
    """Rows one caller takes: per weighted queue in the quota pass and the top-up pass, and
    from the shared queue."""

    base: tuple[int, ...]
    topup: tuple[int, ...]
    shared: int


def _step(left: list[int], shared_left: int, quotas: list[int], share: int):
    """One caller's draw, and its signature: the outcome of every comparison that decided
    the draw. Each comparison is linear in the queue sizes; only the queues the top-up
    visits, in the order visited, enter the signature."""
    n = len(left)
    base = [min(quotas[s], left[s]) for s in range(n)]
    sig: list = [left[s] >= quotas[s] for s in range(n)]
    rest = [left[s] - base[s] for s in range(n)]
    short = share - sum(base)
    sig.append(short > 0)
    topup = [0] * n
    if short > 0:
        positive = tuple(s for s in range(n) if rest[s] > 0)
        visited = []
        for s in sorted(positive, key=lambda s: (-rest[s], s)):
            if short <= 0:
                break
            visited.append(s)
            sig.append(rest[s] >= short)
            take = min(rest[s], short)
            topup[s] = take
            short -= take
        sig += [positive, tuple(visited)]
    shared = 0
    sig.append(shared_left > 0)
    if short > 0 and shared_left > 0:
        sig.append(shared_left >= short)
        shared = min(short, shared_left)
    return Draw(tuple(base), tuple(topup), shared), tuple(sig)


@dataclass(frozen=True)
class Run:
    """Callers ``first + k * period + i`` (1-based ranks) for ``k < repeats`` and
    ``i < count`` each take ``draw``. Before the run's first caller, ``taken`` rows had been
    drawn from each weighted queue and ``shared_taken`` from the shared queue; each
    repetition advances the queues by ``cycle`` (and ``cycle_shared``) rows. A plain run
    has ``repeats == 1``, ``period == count`` and ``cycle`` equal to ``count`` draws."""

    first: int
    count: int
    draw: Draw
    taken: tuple[int, ...]
    shared_taken: int
    repeats: int = 1
    period: int = 0
    cycle: tuple[int, ...] = ()
    cycle_shared: int = 0

    def callers(self) -> int:
        return self.repeats * self.count


def _plain(first: int, count: int, draw: Draw, taken, shared_taken: int) -> Run:
    n = len(draw.base)
    cycle = tuple(count * (draw.base[s] + draw.topup[s]) for s in range(n))
    return Run(first, count, draw, tuple(taken), int(shared_taken), 1, count, cycle, count * draw.shared)


def _taken(draw: Draw) -> list[int]:
    return [draw.base[s] + draw.topup[s] for s in range(len(draw.base))]


def _replays(left: list[int], shared_left: int, pattern, quotas: list[int], share: int) -> bool:
    """True when, from this state, every run of ``pattern`` ((count, draw, sig) triples)
    draws again exactly as recorded, checked at its first and last caller."""
    left = list(left)
    for count, draw, sig in pattern:
        d = _taken(draw)
        for i in (0, count - 1):
            state = [left[s] - i * d[s] for s in range(len(left))]
            state_shared = shared_left - i * draw.shared
            if min(state + [state_shared]) < 0 or _step(state, state_shared, quotas, share) != (draw, sig):
                return False
        left = [left[s] - count * d[s] for s in range(len(left))]
        shared_left -= count * draw.shared
    return min(left + [shared_left]) >= 0


def _repeats(pattern: list, left: list[int], shared_left: int, cycle: list[int], cycle_shared: int,
             quotas: list[int], share: int, most: int) -> int:
    """How many times in a row, up to ``most``, the runs of ``pattern`` replay from this state."""
    lo, hi = 0, most
    while lo < hi:
        mid = (lo + hi + 1) // 2
        start = [n - (mid - 1) * c for n, c in zip(left, cycle)]
        if _replays(start, shared_left - (mid - 1) * cycle_shared, pattern, quotas, share):
            lo = mid
        else:
            hi = mid - 1
    return lo


def _standing(left: list[int], share: int) -> tuple:
    """How far each queue is behind the fullest one. A queue more than a share behind takes no
    part in choosing where the next top-up comes from, so its distance doesn't count."""
    most = max(left, default=0)
    return tuple(most - n if n and most - n <= share else None for n in left)


def plan_runs(sizes: list[int], quotas: list[int], shared_size: int, share: int, callers: int) -> list[Run]:
    """Runs of identical draws for ``callers`` callers over weighted queues of ``sizes``
    (mix order) with per-caller ``quotas`` and a shared queue of ``shared_size`` rows."""
    runs: list[Run] = []
    if share <= 0 or callers <= 0:
        return runs
    left, shared_left, done = list(sizes), int(shared_size), 0
    n = len(left)
    planned: list = []           # (count, draw, signature) of the runs since the last repeated cycle
    seen: dict[tuple, int] = {}  # standing of the queues -> number of the run that began there
    while done < callers:
        state = _standing(left, share)
        if state in seen:
            pattern = planned[seen[state]:]
            period = sum(count for count, _, _ in pattern)
            cycle = [sum(count * _taken(draw)[s] for count, draw, _ in pattern) for s in range(n)]
            cycle_shared = sum(count * draw.shared for count, draw, _ in pattern)
            repeats = _repeats(pattern, left, shared_left, cycle, cycle_shared, quotas, share, (callers - done) // period)
            if repeats:
                first, before, before_shared = done + 1, list(left), shared_left
                for count, draw, _ in pattern:
                    taken = tuple(sizes[s] - before[s] for s in range(n))
                    runs.append(Run(first, count, draw, taken, int(shared_size) - before_shared, repeats, period, tuple(cycle), cycle_shared))
                    before = [x - count * d for x, d in zip(before, _taken(draw))]
                    before_shared -= count * draw.shared
                    first += count
                left = [x - repeats * c for x, c in zip(left, cycle)]
                shared_left -= repeats * cycle_shared
                done += repeats * period
                planned, seen = [], {}
                continue
        seen[state] = len(planned)
        draw, sig = _step(left, shared_left, quotas, share)
        d = _taken(draw)
        if sum(d) + draw.shared == 0:
            break
        lo, hi = 1, callers - done
        while lo < hi:
            mid = (lo + hi + 1) // 2
            later = [left[s] - (mid - 1) * d[s] for s in range(n)]
            later_shared = shared_left - (mid - 1) * draw.shared
            if min(later + [later_shared]) >= 0 and _step(later, later_shared, quotas, share) == (draw, sig):
                lo = mid
            else:
                hi = mid - 1
        runs.append(_plain(done + 1, lo, draw, tuple(sizes[s] - left[s] for s in range(n)), int(shared_size) - shared_left))
        planned.append((lo, draw, sig))
        left = [left[s] - lo * d[s] for s in range(n)]
        shared_left -= lo * draw.shared
        done += lo
    return runs
