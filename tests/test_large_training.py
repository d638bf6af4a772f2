"""Tests for the code paths that full training jobs use with millions of rows."""

import subprocess
import sys

from pyspark import cloudpickle

from tonewire.learning import forest, parcels, perceptron, skipgram


def test_training_code_unpickles_without_package_installed(tmp_path):
    callables = [
        forest._Tree,
        forest._encode_bins,
        forest._compute_histograms,
        forest._split_nodes,
        skipgram._RoundRobinPartitioner,
    ]
    callables += [
        perceptron.stacked,
        perceptron._sum_losses_and_gradients,
        parcels.gathered,
    ]
    script = "import pickle, sys; sys.modules['tonewire'] = None; pickle.load(sys.stdin.buffer)"
    command = [sys.executable, "-c", script]
    subprocess.run(
        command, input=cloudpickle.dumps(callables), cwd=tmp_path, check=True
    )
