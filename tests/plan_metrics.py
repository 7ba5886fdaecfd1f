"""What a query moved when it ran, from the metrics of its final plan."""


def _nodes(plan):
    yield plan
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        yield from _nodes(plan.executedPlan())
    elif kind.endswith("QueryStageExec"):
        yield from _nodes(plan.plan())
    else:
        children = plan.children()
        for i in range(children.size()):
            yield from _nodes(children.apply(i))


def _sum(df, kind, metric):
    found = {p.id(): p.metrics().apply(metric).value() for p in _nodes(df._jdf.queryExecution().executedPlan())
             if p.getClass().getSimpleName() == kind}
    return sum(found.values())


def shuffled_rows(df):
    """Rows that the shuffles of ``df`` wrote; ``df`` has been collected."""
    return _sum(df, "ShuffleExchangeExec", "shuffleRecordsWritten")
