"""DataFrame operators that preserve parallelism under key skew.

They are domain-agnostic and contain no order or supplier logic.
"""
