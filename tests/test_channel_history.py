"""Changes of a gateway's connection, and which readings have to be put in order to find them."""

from builders import flat_df, flat_row
from essflow.operators import channels as CH

HOUR = 3_600_000


def test_hours_without_a_change_are_not_put_in_order(spark, monkeypatch):
    # Made-up readings, ten an hour over three days; the port changes within hour 30 and between hours 49 and 50.
    port = lambda at: 1 if at < 305 else 2 if at < 500 else 3
    flat = flat_df(spark, [flat_row(at, ts=at * HOUR // 10, client_port=port(at)) for at in range(720)])
    ordered, with_previous = [], CH.sequence.with_previous
    monkeypatch.setattr(CH.sequence, "with_previous", lambda df, **given: ordered.append(df.count()) or with_previous(df, **given))
    assert [(r.seq, r.client_port) for r in CH.channel_history(flat).orderBy("seq").collect()] == [(0, 1), (305, 2), (500, 3)]
    # All readings of the hours 0, 30, 31 and 50, and one row for each other hour.
    assert ordered == [4 * 10 + 68]
