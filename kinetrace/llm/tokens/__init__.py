"""Token encoding, decoding and counting with pretrained vocabularies."""
