"""DataFrame-to-DataFrame operators that are independent of storage paths and do not publish output."""
