"""Revenue, customer and data-quality reports.

Parameters named ``live_snapshots`` take the live rows of month-end snapshots, valued in EUR cents: either as stored by
the monthly close, or computed on the fly from the logs.
"""
