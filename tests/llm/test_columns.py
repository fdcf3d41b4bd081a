"""Values that tasks get although the package is only where the job was started."""

import os
import subprocess
import sys

from pyspark import cloudpickle

from closebook.llm.encoders import WordEncoder
from closebook.llm.pieces import PieceEncoder

ELSEWHERE = """
import sys
from pyspark import cloudpickle
words, pieces = cloudpickle.loads(sys.stdin.buffer.read())
assert not any(name.startswith("closebook") for name in sys.modules)
print(len(words.encode("Some words")) // 4 > 0, len(pieces.encode(pieces.marked("Some words"))) > 0)
"""


def test_encoders_travel_without_the_package():
    folder = os.environ["TOKENIZER_DIR"]
    encoders = WordEncoder(f"{folder}/word_bpe_49k.json"), PieceEncoder(f"{folder}/piece_bpe_32k.model")
    done = subprocess.run([sys.executable, "-I", "-c", ELSEWHERE], input=cloudpickle.dumps(encoders), capture_output=True, cwd="/")
    assert done.stdout.split() == [b"True", b"True"], done.stderr.decode()

