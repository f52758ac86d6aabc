"""Machine learning jobs for risk scoring, forecasting, segmentation and recommendations.

Each model is trained only on data available at its cutoff. When the data extends past the cutoff,
the output includes the actual outcome alongside the prediction, so each run is also a backtest.
"""
