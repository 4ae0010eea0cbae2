"""Physical plans keep filters at the scan and pages as top-k."""

from chanscope.plans import messages, search


def plan_text(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_dated_rows_filter_reaches_the_scan(spark, sf001, capsys):
    plan = plan_text(messages.score_messages(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(date_sent)" in plan


def test_channel_filter_reaches_the_scan(spark, sf001, capsys):
    plan = plan_text(search.filter_channels_in(spark, sf001, channels="A,Desconocido"), capsys)
    assert "In(title" in plan and "IsNull(title)" in plan


def test_pages_are_top_k(spark, sf001, capsys):
    plan = plan_text(search.load_more(spark, sf001, offset=48), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "Exchange rangepartitioning" not in plan


def test_recent_window_is_limited_before_the_shuffle(spark, sf001, capsys):
    plan = plan_text(messages.recent_per_channel(spark, sf001), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan
