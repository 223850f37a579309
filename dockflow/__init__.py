"""dockflow: station-based bike-share analytics on Spark.

Raw trip extracts become hourly origin-destination counts and per-station net
flow; weather, calendar and event feeds become hourly covariates; every
station's series is diagnosed, modelled and forecast in one distributed job;
the origin x destination x hour tensor is factorised without ever being made
dense; and live dock snapshots are ingested with Structured Streaming.

Every operator takes and returns Spark DataFrames. ``dockflow.plans`` holds
the end-to-end jobs, each a function of ``(spark, source_dir)``.
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    # Functions run by pandas UDFs are pickled with their code, so executors
    # need not have dockflow installed.
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_closures()
