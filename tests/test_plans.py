"""Physical plan shape: pruning, pushdown, one shuffle per window aggregate and
no Python evaluation in the decoders."""

from __future__ import annotations


from chargeflow.plans import device, messages, events


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_max_reads_three_columns_and_shuffles_once(spark, small_dir):
    p = plan(device.device_minute_max_soc(spark, small_dir))
    assert "ReadSchema: struct<id:string,uptTime:bigint,soc:double>" in p
    assert p.count("Exchange hashpartitioning") == 1


def test_metered_windows_push_the_null_filter(spark, small_dir):
    p = plan(device.device_minute_energy_delta(spark, small_dir))
    assert "PushedFilters: [IsNotNull(kwhMeter)]" in p


def test_decoders_stay_in_the_jvm(spark, small_dir):
    for job in (messages.charging_decode, messages.charging_decode_strict,
                messages.charging_coerce_scalars, messages.charging_decode_nested,
                messages.charging_mixed_timestamps, events.events_user_day_metrics):
        p = plan(job(spark, small_dir))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_each_message_is_parsed_once(spark, small_dir):
    from chargeflow.sources import tables

    plans = {job.__name__: plan(job(spark, small_dir)) for job in (
        messages.charging_coerce_scalars, messages.charging_decode_nested,
        messages.charging_cell_readings, messages.decode_by_schema_document,
        messages.bill_latest_soc)}
    plans["quarantined"] = plan(messages.quarantined(tables.messages(spark, small_dir)))
    for name, p in plans.items():
        assert p.count("parseJson") == 1, name


def test_network_load_names_both_ends_of_each_minute(spark, small_dir):
    load = device.network_minute_load(spark, small_dir)
    assert load.columns == ["uptTimeStart", "uptTimeEnd", "bills", "chargers", "totalDirectPower"]
    assert load.filter("uptTimeEnd = uptTimeStart + 60000").count() == load.count() > 0


def test_watermark_scans_and_shuffles_the_rows_once(spark, small_dir):
    from chargeflow.operators.running import range_maxima
    from chargeflow.sources import tables

    p = plan(range_maxima(tables.bms(spark, small_dir), ["arrivalMs", "ingestSeq"], {"seen": "uptTime"}))
    assert p.count("FileScan") == 1 and p.count("Exchange") == 1
