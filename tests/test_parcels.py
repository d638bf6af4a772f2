import numpy as np
import pyarrow as pa

from tonewire.learning import parcels


def pack_vectors(vectors):
    terms = pa.array([f"term{i}" for i in range(len(vectors))])
    return parcels.pack(
        "bucket", np.arange(len(vectors)) // 1000, terms, vectors=vectors
    )


def test_pack_unpack_round_trip_is_bit_exact():
    vectors = np.random.default_rng(1).normal(size=(2001, 6))
    vectors[0] = [np.nan, np.inf, -0.0, 5e-324, 1e308, 0.1]
    unpacked = parcels.unpack_numbers(pack_vectors(vectors)["vectors"], np.float64, 6)
    assert unpacked.tobytes() == vectors.tobytes()


def test_single_precision_values_are_compressed_losslessly():
    vectors = (
        np.random.default_rng(1).normal(size=(3000, 6)).astype(np.float32).astype(float)
    )
    packed = pack_vectors(vectors)["vectors"]
    assert packed.nbytes < 0.5 * vectors.nbytes
    assert (parcels.unpack_numbers(packed, np.float64, 6) == vectors).all()
