"""K-way merge of sorted streams with a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from collections.abc import Iterator, Sequence


def merge[T](streams: Sequence[Iterator[T]]) -> Iterator[T]:
    """Merge sorted ``streams`` into a single sorted iterator.

    Each internal node stores the index of the stream that lost its comparison. When the winning
    stream advances, only its leaf-to-root path is updated, costing one comparison per level.
    """
    n_streams = len(streams)
    if not n_streams:
        return
    heads = [next(stream, None) for stream in streams]

    def precedes(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    losers = [0] * n_streams
    winners = [0] * n_streams + list(range(n_streams))
    for node in range(n_streams - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(streams[winner], None)
        node = winner + n_streams
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
