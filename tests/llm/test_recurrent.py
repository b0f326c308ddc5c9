import numpy as np

from tributary.llm import recurrent as net

SHAPE = net.Shape(hidden=5, frequent_classes=2, class_size=3, rare_classes=2)


def _weights():
    w = net.initial_weights(SHAPE, np.arange(6) + 1.0, np.array([4.0, 2.0]))
    rng = np.random.default_rng(0)
    return {k: v.astype(np.float64) + rng.normal(size=v.shape) * 0.3 for k, v in w.items()}


def test_gradients_match_differences():
    w = _weights()
    docs = [np.array([0, 3, 7, 1]), np.array([5, 6])]
    tokens, owner, first = net._streams(docs, 2)
    g, _ = net._gradients(w, SHAPE, tokens, owner >= 0, first, np.zeros((2, 5)))
    loss = lambda: -net.log_likelihoods(w, SHAPE, docs).sum() / 6
    rng = np.random.default_rng(1)
    for name, value in w.items():
        for _ in range(6):
            at = tuple(rng.integers(0, s) for s in value.shape)
            old = value[at]
            value[at] = old + 1e-3
            up = loss()
            value[at] = old - 1e-3
            down = loss()
            value[at] = old
            assert abs((up - down) / 2e-3 - g[name][at]) < 2e-3, (name, at)


def test_probabilities_sum_to_one_and_state_crosses_windows():
    w = _weights()
    start = np.array([2, 6, 4])
    longer = [np.append(start, token) for token in range(8)]
    alone = net.log_likelihoods(w, SHAPE, [start])[0]
    assert np.isclose(np.exp(net.log_likelihoods(w, SHAPE, longer) - alone).sum(), 1, atol=1e-5)
    docs = [np.random.default_rng(i).integers(0, 8, 5 + 40 * i) for i in range(6)]
    assert np.allclose(net.log_likelihoods(w, SHAPE, docs, count=2, window=7), net.log_likelihoods(w, SHAPE, docs, count=9, window=500), atol=1e-3)


def test_training_learns_what_follows():
    docs = [np.tile([0, 4], 40) for _ in range(60)] + [np.tile([1, 5], 40) for _ in range(60)]
    w = net.initial_weights(SHAPE, np.ones(6), np.ones(2))
    before = net.log_likelihoods(w, SHAPE, docs).mean()
    for _ in range(4):
        w, read = net.train(w, SHAPE, docs, count=16)
    assert read == 120 * 80 and net.log_likelihoods(w, SHAPE, docs).mean() > 0.4 * before


def test_training_reads_long_documents_to_their_end():
    w = net.initial_weights(SHAPE, np.ones(6), np.ones(2))
    few = [np.repeat([0, 4], [50, 30])]  # its second word comes late
    many = [np.zeros(20, int) for _ in range(60)] + [np.repeat([0, 4], [500, 30])]
    for docs in (few, many):
        after, read = net.train(w, SHAPE, docs)
        assert read == sum(map(len, docs))
        assert not np.array_equal(after["input"][4], w["input"][4])
        assert net.log_likelihoods(after, SHAPE, [np.full(30, 4)])[0] != net.log_likelihoods(w, SHAPE, [np.full(30, 4)])[0]


def test_scoring_reads_more_steps_at_once_when_few_lanes_are_left():
    docs = [np.zeros(20, int) for _ in range(7)] + [np.zeros(4_000, int)]
    owner = net._streams(docs, 8)[1]
    read = list(net._windows(owner, 8 * 20))
    assert len(read) == 1 + -(-3_980 // 160)  # 200 windows of 20 steps otherwise
    assert sum(len(owner[part]) for part in read) == 4_000 and sum((owner[part] >= 0).sum() for part in read) == 4_140


def test_large_weights_neither_overflow_nor_vanish():
    w = {k: v * 100 for k, v in _weights().items()}
    start = np.array([2, 6, 4])
    each = net.log_likelihoods(w, SHAPE, [np.append(start, token) for token in range(8)])
    assert np.isclose(np.exp(each - net.log_likelihoods(w, SHAPE, [start])[0]).sum(), 1, atol=1e-3)
    tokens, owner, first = net._streams([start], 1)
    g, _ = net._gradients(w, SHAPE, tokens, owner >= 0, first, np.zeros((1, 5)))
    assert all(np.isfinite(x).all() for x in g.values())
