"""Models trained on the usage table. Only model parameters are collected to the driver."""
