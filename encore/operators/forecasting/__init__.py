"""Weekly seasonal ARIMA for many keyed daily series at once.

:mod:`.sarima` holds the per-series model in NumPy (exact Gaussian likelihood by a
Kalman filter, quasi-Newton fitting, state-space forecasts). :mod:`.spark` runs it
for every key on the executors with ``applyInPandas``; :mod:`.closed_form` holds
the fixed-coefficient forecasts that need no fitting and stay in Spark SQL.
"""
