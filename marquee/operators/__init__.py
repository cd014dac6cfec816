"""DataFrame -> DataFrame building blocks over typed views, likes and pairs."""
