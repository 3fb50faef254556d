"""DataFrame transformations for kills, damage, movement, players and feed quality."""
