"""Kernel regression temperature forecasts, forecast evaluation and linear baseline models.

A kernel forecast is the Nadaraya-Watson estimate: the mean of all earlier readings, each weighted
by its distance to the target in space, day of year and hour of day. The three Gaussian weights
are either added (the ``"sum"`` kernel) or multiplied (the ``"product"`` kernel).
"""
