"""Read shuffle metrics from a DataFrame's executed plan."""


def shuffled_bytes(df):
    """Execute `df` and return the total uncompressed shuffle size in bytes."""
    return _sum_shuffle_metric(df, "dataSize")


def shuffled_rows(df):
    """Execute `df` and return the total number of shuffled rows."""
    return _sum_shuffle_metric(df, "shuffleRecordsWritten")


def _sum_shuffle_metric(df, metric_name):
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan().executedPlan())
    exchanges = [node for node in nodes if node.nodeName() == "Exchange"]
    assert exchanges
    return sum(node.metrics().apply(metric_name).value() for node in exchanges)


def _walk_plan(node):
    yield node
    if node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for n in range(node.children().size()):
        yield from _walk_plan(node.children().apply(n))
