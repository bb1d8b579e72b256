"""Traffic analyses implemented as DataFrame transformations.

Reports are not deduplicated unless a function says otherwise, and reports with a null in a required
field are excluded. Functions with a ``windowing`` parameter also support streaming DataFrames.
"""
