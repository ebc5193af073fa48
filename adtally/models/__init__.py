"""Models trained on ad events: click rates, traffic, user segments and banner recommendations."""
