"""Dataset definitions of the billing and finance jobs, as DataFrame functions."""
