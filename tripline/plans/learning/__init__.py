"""Jobs that train models on historical logs and run inference with them."""
