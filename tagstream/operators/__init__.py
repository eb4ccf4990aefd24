"""DataFrame-to-DataFrame operators: validation, posts, hashtags, text, sketches,
graphs and models. None of them reads or writes storage."""
