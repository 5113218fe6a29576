"""A neural network that predicts the mean and variance of a player's next points (Nix and Weigend, 1994).

MLlib has no regressor with a variance output, so the model runs in NumPy inside Spark tasks. Rows stay on the
executors; only weights and fixed-size aggregates are exchanged with the driver.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only NumPy and PyArrow installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
