"""DataFrame-to-DataFrame building blocks of the jobs.

cleaning, customers, profiling, ranking, joins, timeseries, features, preprocess,
selection, metrics, linear, text, neighbors, trees, clustering, anomaly,
forecasting and merge; see each module's notes on how it behaves on large inputs.
"""
