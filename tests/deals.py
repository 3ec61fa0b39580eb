"""The deal of rows to callers, one caller after the other, as a plain loop."""

from __future__ import annotations

from ringlist.operators.drawplan import Draw


def expand(runs) -> list[Draw]:
    """The draw of every caller in rank order, from a plan."""
    by_rank = {r.first + k * r.period + i: r.draw for r in runs for k in range(r.repeats) for i in range(r.count)}
    return [by_rank[c] for c in sorted(by_rank)]


def simulate(sizes, quotas, shared, share, callers) -> list[Draw]:
    """What each caller takes: quotas first, then from the fullest queue, then from the shared one."""
    left, out = list(sizes), []
    for _ in range(callers if share > 0 else 0):
        base = [min(q, n) for q, n in zip(quotas, left)]
        left = [n - b for n, b in zip(left, base)]
        short, topup = share - sum(base), [0] * len(left)
        while short and any(left):
            s = left.index(max(left))
            take = min(short, left[s])
            topup[s] += take
            left[s] -= take
            short -= take
        rest = min(short, shared)
        shared -= rest
        out.append(Draw(tuple(base), tuple(topup), rest))
    return out
