"""Loaders for command-line tools that are installed on the executors."""

import json
import os
import re
import shutil
import subprocess
import tempfile
from collections.abc import Sequence
from datetime import timedelta
from typing import BinaryIO

from textmill.models import Model
from textmill.rules import PDF_TYPES

TOOL_TIMEOUT = timedelta(seconds=300)
INPUT_PATH = "/dev/stdin"

# Drop the video stream and encode the audio as high-quality variable-bitrate MP3.
MP3_OPTIONS = ("-vn", "-acodec", "libmp3lame", "-q:a", "2")


def ffmpeg_audio(program: str = "ffmpeg", deadline: timedelta = TOOL_TIMEOUT) -> Model:
    """Create an audio extractor that converts any video supported by ffmpeg to MP3."""
    base_command = [
        _find_executable(program),
        "-nostdin",
        "-loglevel",
        "error",
        "-i",
        INPUT_PATH,
    ]
    command = [*base_command, *MP3_OPTIONS, "-f", "mp3", "pipe:1"]
    return lambda content, file_type: run_tool(command, content, deadline)


def ocr_parser(
    pdf_program: str = "pdftotext",
    image_program: str = "tesseract",
    deadline: timedelta = TOOL_TIMEOUT,
) -> Model:
    """Create a parser that emits one element per paragraph of a PDF text layer or image OCR output."""
    pdf_command = [_find_executable(pdf_program), "-enc", "UTF-8", INPUT_PATH, "-"]
    image_command = [_find_executable(image_program), "stdin", "stdout"]

    def parse(content: bytes, file_type: str | None) -> str:
        command = pdf_command if file_type in PDF_TYPES else image_command
        pages = (
            run_tool(command, content, deadline).decode(errors="replace").split("\f")
        )
        elements = [
            {"type": "text", "page": page_number, "content": paragraph.strip()}
            for page_number, page in enumerate(pages, 1)
            for paragraph in re.split(r"\n\s*\n", page)
            if paragraph.strip()
        ]
        return json.dumps({"document": {"elements": elements}})

    return parse


def run_tool(command: Sequence[str], content: bytes, deadline: timedelta) -> bytes:
    """Run a tool on ``content`` and return its stdout; raise if it fails or times out.

    Video and PDF readers need seekable input, which rules out a pipe. Stdin is an anonymous
    temporary file instead, so nothing is left behind even if the executor is killed.
    """
    name = os.path.basename(command[0])
    seconds = deadline.total_seconds()
    with _create_temp_file() as input_file:
        input_file.write(content)
        input_file.seek(0)
        try:
            result = subprocess.run(
                command, stdin=input_file, capture_output=True, timeout=seconds
            )
        except subprocess.TimeoutExpired:
            raise TimeoutError(f"{name} timed out after {seconds:g} seconds") from None
    if result.returncode != 0:
        error_message = result.stderr.decode(errors="replace").strip()
        raise RuntimeError(
            f"{name} exited with status {result.returncode}: {error_message}"
        )
    return result.stdout


def _create_temp_file() -> BinaryIO:
    if hasattr(os, "memfd_create"):
        return open(os.memfd_create("textmill-input"), "w+b")
    return tempfile.TemporaryFile()


def _find_executable(program: str) -> str:
    path = shutil.which(program)
    if path is None:
        raise FileNotFoundError(f"{program} is not installed on this executor")
    return path
