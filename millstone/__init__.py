"""millstone: Spark jobs for a tabular classifier and the service that scores it.

The library covers four stages of that work, all as DataFrame operators:

* profile and prepare a labelled table (``operators.profile``, ``operators.cleaning``,
  ``operators.splitting``, ``operators.features``);
* train, cross-validate, tune, evaluate and register models (``operators.models``,
  ``operators.evaluate``, ``operators.runs``);
* score rows and JSON requests in batches or streams (``operators.requests``,
  ``streaming``);
* turn the scoring log and scraped samples into counters, quantiles, rates and alerts
  (``operators.series``, ``operators.timeseries``, ``operators.alerting``).

``plans`` holds the ready-made jobs that read the grain tables from a folder and run one
of those computations end to end.
"""

__all__ = ["session"]
