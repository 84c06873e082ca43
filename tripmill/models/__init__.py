"""Models trained on valid trips.

Each model first aggregates the trips into moments or weighted bins and is fitted to those aggregates,
so the number of scans over the trips is fixed regardless of the number of training iterations.
"""
