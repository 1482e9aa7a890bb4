"""DataFrame-in, DataFrame-out operators: windows, features, sampling, augmentation,
scaling, trees, forests and metrics."""
