"""DataFrame transformations over change frames. Stateless operators also support streaming."""
