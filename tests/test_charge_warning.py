"""Charge-warning labels match brute force, and the model learns a planted signal on held-out packs."""

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from builders import flat_df, flat_row
from essflow.operators import alarms as A
from essflow.operators import charge_warning as CW

HOUR = 3_600_000


def _fleet(seed=11, packs=60, snapshots=30):
    """Made-up packs: a snapshot with a high cell voltage is usually followed by an over-voltage warning."""
    rnd = random.Random(seed)
    rows, seq = [], 0
    for p in range(packs):
        for k in range(snapshots):
            ts = 1_700_000_000_000 + k * 2 * HOUR + rnd.randint(0, 1000)
            high = rnd.random() < 0.3
            for cell in range(1, 5):
                volt = 3.3 + rnd.uniform(-0.05, 0.05) + (0.5 if high and cell == 1 else 0.0)
                seq += 1
                rows.append(flat_row(seq, station="s1", etype="cell", eid=f"p{p}", ts=ts, name=f"volt{cell}",
                                     value=str(round(volt, 3))))
            seq += 1
            rows.append(flat_row(seq, station="s1", etype="cell", eid=f"p{p}", ts=ts, name="temp1",
                                 value=str(rnd.randint(20, 30))))
            if high == (rnd.random() < 0.9):
                seq += 1
                rows.append(flat_row(seq, station="s1", etype="cell", eid=f"p{p}", ts=ts + rnd.randint(1, HOUR // 2),
                                     name="over_volt_1", value="1", remark="warn"))
    return rows


def test_labels_match_brute_force(spark):
    rows = _fleet(packs=8, snapshots=12)
    flat = flat_df(spark, rows)
    got = {(r.equipment_id, r.ts): (r.label, r.next_warning_ts)
           for r in CW.label_snapshots(CW.pack_snapshots(flat), A.alarm_records(flat)).collect()}
    warnings = {}
    for r in rows:
        if r["remark"] == "warn":
            warnings.setdefault(r["equipment_id"], []).append(r["ts"])
    snaps = {(r["equipment_id"], r["ts"]) for r in rows if r["remark"] == ""}
    assert set(got) == snaps
    for (pack, ts), (label, nxt) in got.items():
        later = [w for w in warnings.get(pack, []) if w > ts]
        expect_next = min(later) if later else None
        assert nxt == expect_next
        assert label == (1.0 if expect_next is not None and expect_next - ts <= HOUR else 0.0)


def test_model_ranks_held_out_packs(spark):
    flat = flat_df(spark, _fleet())
    labelled = CW.label_snapshots(CW.pack_snapshots(flat), A.alarm_records(flat))
    scored = CW.train_and_score(labelled)
    held = scored.filter("held_out")
    assert held.count() > 0 and scored.filter("NOT held_out").count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
    assert auc > 0.8
