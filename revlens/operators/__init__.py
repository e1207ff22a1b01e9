"""DataFrame operators over the order table.

``filters`` and ``periods`` work row by row; ``reports``, ``explore``,
``growth`` and ``kpis`` aggregate; ``dimensions`` builds slicing tables;
``quality`` checks the data; ``measures`` and ``time_measures`` evaluate
report measures at a chosen grain and filter.
"""
